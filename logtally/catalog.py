"""Registry of named queries that run on a data directory, and their independent reference SQL."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.estimates import queries as estimates
from logtally.plans.health import queries as health
from logtally.plans.ingest import queries as ingest
from logtally.plans.models import queries as models
from logtally.plans.reports import queries as reports
from logtally.plans.security import queries as security
from logtally.plans.text import queries as text
from logtally.plans.traffic import queries as traffic
from logtally.plans.visits import queries as visits
from logtally.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        reports,
        text,
        ingest,
        traffic,
        health,
        visits,
        security,
        estimates,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


@cache
def sql_files() -> dict[str, Path]:
    """Return the package's reference SQL files, keyed by name. Each is stored next to the code it validates."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_query_sql(name: str) -> str:
    """Load a DuckDB query, expanding each ``{{other}}`` placeholder into that file's query.

    The query expects views with the same names as the tables.
    """
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query_sql(match[1])})", template
    )
