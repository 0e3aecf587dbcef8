"""Specs for the nine standard reports, shared by single, combined and streaming runs.

Each report requires different fields, and so skips different malformed lines. There is deliberately no
shared validity check, as it would change the results. Strings are compared exactly, lines are not
deduplicated, ties go to the smaller key in byte order, and a report with no matching lines has no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit

from logtally.functions.log_fields import format_log_date, is_on_date
from logtally.functions.measures import checked_bigint, sum_or_zero, widen_integer
from logtally.functions.strings import contains_any
from logtally.sources.access_log import filter_not_null, parse_log

# Default report parameters.
DEFAULT_PREFIX = "/images/smilies/"
DEFAULT_CLIENT = "96.32.128.5"
DEFAULT_STATUS = "404"
DEFAULT_DAY = date(2020, 12, 19)
DEFAULT_SUCCESS_DAY = date(2022, 1, 16)
DEFAULT_SUCCESS_STATUS = "200"
DEFAULT_TOP_CLIENTS = 3

# Client IPs tracked by the standard reports.
TRACKED_CLIENTS = (DEFAULT_CLIENT, "198.51.100.5")


@dataclass(frozen=True, eq=False)
class Question:
    """A report that aggregates, by ``key``, the lines that have all fields in ``needs`` and pass its filters.

    ``usable`` is an extra check on a line's structure, and ``matches`` filters on the report's parameters.
    ``top`` limits the result to that many keys with the most hits. Every matching line contains one of the ``clues``
    as a substring, which allows most lines to be filtered out before parsing.
    """

    name: str
    key_name: str
    key: Column
    needs: Sequence[str]
    measures: Sequence[str] = ("hits",)
    usable: Column | bool = True
    matches: Column | bool = True
    top: int | None = None
    clues: Sequence[str] = ()

    def can_use(self) -> Column:
        """Check that a parsed line has the required fields and structure, regardless of ``matches``."""
        return reduce(
            lambda acc, field: acc & col(field).isNotNull(),
            self.needs,
            lit(self.usable),
        )

    def answer(self, log: DataFrame) -> DataFrame:
        """Compute the report from a parsed log."""
        filtered = filter_not_null(
            log.filter(lit(self.matches)).filter(lit(self.usable)), *self.needs
        )
        totals = filtered.groupBy(self.key.alias(self.key_name)).agg(
            count("*").alias("hits"),
            checked_bigint(sum_or_zero(widen_integer(col("bytes")))).alias(
                "total_bytes"
            ),
        )
        totals = totals.select(self.key_name, *self.measures)
        return (
            totals if self.top is None else self.in_report_order(totals).limit(self.top)
        )

    def answer_lines(self, lines: DataFrame) -> DataFrame:
        """Compute the report from raw lines."""
        if self.clues:
            lines = lines.filter(contains_any(col("line"), self.clues))
        return self.answer(parse_log(lines))

    def in_report_order(self, df: DataFrame) -> DataFrame:
        """Sort by descending hits for a ranked report, and by key otherwise."""
        return (
            df.orderBy(self.key_name)
            if self.top is None
            else df.orderBy(desc("hits"), self.key_name)
        )


def hits_for_path_prefix(prefix: str = DEFAULT_PREFIX) -> Question:
    """Count the hits on paths that start with a prefix."""
    has_prefix = col("path").startswith(prefix)
    return Question(
        "hits_for_path_prefix",
        "label",
        lit("hits"),
        ["path"],
        matches=has_prefix,
        clues=[prefix],
    )


def hits_for_client(clients: Sequence[str] = (DEFAULT_CLIENT,)) -> Question:
    """Count the hits from the given client IPs, including truncated and malformed lines."""
    client = col("client_ip")
    return Question(
        "hits_for_client",
        "client_ip",
        client,
        ["client_ip"],
        matches=client.isin(*clients),
        clues=clients,
    )


def hits_by_method() -> Question:
    """Count the requests per HTTP method, exactly as logged."""
    return Question("hits_by_method", "method", col("method"), ["method"])


def most_hit_path() -> Question:
    """Find the most requested path, query string included."""
    return Question("most_hit_path", "path", col("path"), ["path"], top=1)


def most_active_client() -> Question:
    """Find the client with the most lines, including truncated and malformed ones."""
    return Question(
        "most_active_client", "client_ip", col("client_ip"), ["client_ip"], top=1
    )


def hits_for_status(status: str = DEFAULT_STATUS) -> Question:
    """Count the responses with the given status code."""
    key = col("status")
    return Question(
        "hits_for_status",
        "status",
        key,
        ["status"],
        matches=key == status,
        clues=[status],
    )


def bytes_on_date(day: date = DEFAULT_DAY) -> Question:
    """Total the bytes served on the given day, using the date as logged by the server."""
    return _bytes_report_spec("bytes_on_date", day, lit(True))


def bytes_on_date_with_status(
    day: date = DEFAULT_SUCCESS_DAY, status: str = DEFAULT_SUCCESS_STATUS
) -> Question:
    """Total the bytes served for the given day and status code."""
    return _bytes_report_spec("bytes_on_date_with_status", day, col("status") == status)


def _bytes_report_spec(name: str, day: date, condition: Column) -> Question:
    return Question(
        name,
        "label",
        lit("data"),
        ["log_date", "bytes"],
        measures=["total_bytes"],
        matches=is_on_date(day) & condition,
        clues=[format_log_date(day)],
    )


def top_clients_with_bytes(k: int | None = DEFAULT_TOP_CLIENTS) -> Question:
    """Find the top clients by number of complete lines, and their byte totals.

    A line whose size is ``-`` or invalid counts as a hit with zero bytes. ``k=None`` lists every client.
    """
    if k is not None and k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return Question(
        "top_clients_with_bytes",
        "client_ip",
        col("client_ip"),
        ["bytes_raw"],
        measures=["hits", "total_bytes"],
        usable=col("n_tokens") >= 7,
        top=k,
    )


def default_report_specs() -> list[Question]:
    """Return all nine report specs with their standard parameters."""
    return [
        hits_for_path_prefix(),
        hits_for_client(TRACKED_CLIENTS),
        hits_by_method(),
        most_hit_path(),
        most_active_client(),
        hits_for_status(),
        bytes_on_date(),
        top_clients_with_bytes(),
        bytes_on_date_with_status(),
    ]
