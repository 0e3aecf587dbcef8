"""Visit analysis. A visit is a client's page views, ordered by time and line id, up to the next inactivity gap.

A gateway IP that is never idle produces a single visit with a large share of all views. To avoid that skew, nothing
here partitions by visit or client alone. Views are numbered globally and then processed in blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from logtally.functions.measures import sum_or_zero
from logtally.functions.periods import month_start, seconds_between, utc_date
from logtally.operators.ordering import BLOCK_SIZE, window_in_blocks, with_position
from logtally.operators.ranking import top_per_group
from logtally.operators.sessions import aggregate_event_spans, merge_spans
from logtally.plans.visits.sessions import SESSION_GAP_SECONDS
from logtally.sources.access_log import page_views

CHECKOUT_STAGES = ("/shop/", "/cart/", "/checkout/", "/checkout/done.html")


def ordered_page_views(log: DataFrame) -> DataFrame:
    """Deduplicate page views and add a global ``position`` ordered by client, time and line id."""
    views = page_views(log).select(
        "client_ip", "request_time", "line_id", col("resource").alias("page")
    )
    return with_position(
        views.distinct(), ["client_ip", "request_time", "line_id"]
    ).drop("line_id")


def session_steps(
    log: DataFrame, ahead: int, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return page views with an entry flag and lookahead columns within each visit.

    ``is_entry`` flags the first view. ``page_1`` to ``page_<ahead>`` are the next pages, and
    ``seconds_to_next`` is the time until the next view; they are null past the end of the visit.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def value_at(column: str, offset: int) -> Column:
            return lead(column, offset).over(window) if offset else col(column)

        def gap_before(offset: int) -> Column:
            return seconds_between(
                value_at("request_time", offset - 1), value_at("request_time", offset)
            )

        def continues_visit(offset: int) -> Column:
            return (
                value_at("client_ip", offset - 1) == value_at("client_ip", offset)
            ) & (gap_before(offset) <= gap_seconds)

        columns = {
            "is_entry": ~coalesce(continues_visit(0), lit(False)),
            "seconds_to_next": when(continues_visit(1), gap_before(1)),
        }
        is_same_visit = lit(True)
        for offset in range(1, ahead + 1):
            is_same_visit &= continues_visit(offset)
            columns[f"page_{offset}"] = when(is_same_visit, value_at("page", offset))
        return columns

    return window_in_blocks(
        ordered_page_views(log),
        [],
        "position",
        build_window_columns,
        before=1,
        after=ahead,
    )


def entries_and_exits(log: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and mean seconds to the next view for each page."""
    is_exit = col("page_1").isNull()
    return (
        session_steps(log, ahead=1)
        .groupBy("page")
        .agg(
            count("*").alias("views"),
            count_if("is_entry").alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(col("is_entry") & is_exit).alias("bounces"),
            avg("seconds_to_next").alias("mean_seconds"),
        )
    )


def frequent_page_sequences(log: DataFrame, min_occurrences: int = 2) -> DataFrame:
    """Return frequent three-page sequences within visits, with occurrence and distinct client counts."""
    column_mapping = {
        "page": "first_page",
        "page_1": "second_page",
        "page_2": "third_page",
    }
    return (
        session_steps(log, ahead=2)
        .dropna(subset="page_2")
        .withColumnsRenamed(column_mapping)
        .groupBy(*column_mapping.values())
        .agg(
            count("*").alias("occurrences"),
            count_distinct("client_ip").alias("client_count"),
        )
        .filter(col("occurrences") >= min_occurrences)
    )


def related_pages(
    log: DataFrame, reach: int = 3, min_clients: int = 2, k: int = 5
) -> DataFrame:
    """Return the top ``k`` pages viewed within ``reach`` steps of each page in a visit, ranked by distinct clients."""
    next_pages = array(*(f"page_{offset}" for offset in range(1, reach + 1)))
    page_pairs = (
        session_steps(log, ahead=reach)
        .select("client_ip", "page", explode(next_pages).alias("later"))
        .filter(col("page") != col("later"))
        .groupBy(
            least("page", "later").alias("one"),
            greatest("page", "later").alias("other"),
        )
        .agg(count_distinct("client_ip").alias("client_count"))
        .filter(col("client_count") >= min_clients)
    )
    symmetric_pairs = page_pairs.select(
        stack(lit(2), "one", "other", "other", "one").alias("page", "related_page"),
        "client_count",
    )
    top_related = top_per_group(
        symmetric_pairs,
        ["page"],
        [desc("client_count"), "related_page"],
        k,
        "related_rank",
    )
    return top_related.select("page", "related_rank", "related_page", "client_count")


def funnel(
    log: DataFrame,
    stages: Sequence[str] = CHECKOUT_STAGES,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count the visits that reach each of the ``stages`` (path prefixes) in order, per UTC month of visit start.

    Each short span of a visit is reduced to a transition table that maps the number of stages completed before
    the span to the number completed after it. Composing the span tables gives one table per day of a visit,
    and composing the daily tables gives the number of stages the visit completed.
    """
    if not stages:
        raise ValueError("a funnel needs at least one stage")
    stage_matches = array(
        *(col("page").startswith(prefix) for prefix in stages), lit(False)
    )
    step = when(
        array_contains(stage_matches, True),
        struct("position", stage_matches.alias("matches")),
    )
    block = floor(col("position") / BLOCK_SIZE).alias("block")
    sorted_steps = sort_array(collect_list(step)).alias("steps")
    block_spans = aggregate_event_spans(
        ordered_page_views(log),
        ["client_ip", block],
        "request_time",
        gap_seconds,
        [sorted_steps],
    )

    def apply_views(initial_stage: Column) -> Column:
        return aggregate(
            "steps",
            initial_stage,
            lambda completed, view: completed + view["matches"][completed].cast("int"),
        )

    def apply_transitions(initial_stage: Column) -> Column:
        return aggregate(
            "steps",
            initial_stage,
            lambda completed, transition: transition["passed"][completed],
        )

    def merge_funnel_spans(
        spans: DataFrame, transition_fn: Callable[[Column], Column], keys: list[str]
    ) -> DataFrame:
        transition_table = transform(sequence(lit(0), lit(len(stages))), transition_fn)
        transition = struct(
            get("steps", 0)["position"].alias("position"),
            transition_table.alias("passed"),
        )
        spans = spans.withColumn("effect", when(size("steps") > 0, transition)).drop(
            "steps"
        )
        return merge_spans(
            spans,
            keys,
            gap_seconds,
            [sort_array(collect_list("effect")).alias("steps")],
        )

    daily_spans = merge_funnel_spans(
        block_spans.withColumn("day", utc_date("session_start")),
        apply_views,
        ["client_ip", "day"],
    )
    visits = merge_funnel_spans(daily_spans, apply_transitions, ["client_ip"])
    completed_stages = apply_transitions(lit(0))
    return (
        visits.groupBy(
            month_start(utc_date("session_start")).alias("utc_month"),
            completed_stages.alias("passed"),
        )
        .count()
        .withColumn("stage", explode(sequence(lit(1), lit(len(stages)))))
        .groupBy("utc_month", "stage")
        .agg(
            sum_or_zero(when(col("passed") >= col("stage"), col("count"))).alias(
                "visits"
            )
        )
    )
