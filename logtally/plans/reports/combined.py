"""Compute multiple reports in a single pass over the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from logtally.functions.measures import checked_bigint, sum_or_zero, widen_integer
from logtally.operators.ranking import top_per_group
from logtally.plans.reports.questions import Question
from logtally.session import run_concurrently
from logtally.sources.reports import check_output_unused, is_complete, write_report
from logtally.sources.scratch import stage


def aggregate_by_key(log: DataFrame, questions: Sequence[Question]) -> DataFrame:
    """Total the hits and bytes per report and key in a single batch or streaming aggregation."""
    report_structs = (
        when(
            spec.can_use() & spec.matches,
            struct(
                lit(spec.name).alias("report"),
                spec.key.alias("report_key"),
                when(lit("total_bytes" in spec.measures), col("bytes")).alias("bytes"),
            ),
        )
        for spec in questions
    )
    return (
        log.select(inline(array(*report_structs)))
        .filter(col("report").isNotNull())
        .groupBy("report", "report_key")
        .agg(
            count("*").alias("hits"),
            sum_or_zero(widen_integer(col("bytes"))).alias("total_bytes"),
        )
    )


def filter_top_k(totals: DataFrame, questions: Sequence[Question]) -> DataFrame:
    """Keep the top k keys of each ranked report. In other reports each key is its own group, so all are kept."""
    limits = {spec.name: spec.top for spec in questions if spec.top}
    if not limits:
        return totals
    limit = map_from_arrays(lit(list(limits)), lit(list(limits.values())))[
        col("report")
    ]
    candidates = totals.withColumn("contest", when(limit.isNull(), col("report_key")))
    order = [desc("hits"), "report_key"]
    ranked = top_per_group(
        candidates, ["report", "contest"], order, max(limits.values()), "place"
    )
    return ranked.filter(col("place") <= coalesce(limit, lit(1))).drop(
        "contest", "place"
    )


def mask_unreported_measures(
    totals: DataFrame, questions: Sequence[Question]
) -> DataFrame:
    """Set the measures that a row's report does not include to null."""

    def is_reported(measure: str):
        return col("report").isin(
            [spec.name for spec in questions if measure in spec.measures]
        )

    return totals.select(
        "report",
        "report_key",
        when(is_reported("hits"), col("hits")).alias("hits"),
        when(is_reported("total_bytes"), checked_bigint(col("total_bytes"))).alias(
            "total_bytes"
        ),
    )


def compute_all_reports(log: DataFrame, questions: Sequence[Question]) -> DataFrame:
    """Return all report results as rows of ``report``, ``report_key``, ``hits`` and ``total_bytes``."""
    return mask_unreported_measures(
        filter_top_k(aggregate_by_key(log, questions), questions), questions
    )


def write_all_reports(
    log: DataFrame, questions: Sequence[Question], output_dir: str
) -> DataFrame | None:
    """Write each report to a subdirectory named after it, skipping reports that are already complete.

    Rerunning after an interruption therefore writes only the missing reports. Returns the results that were
    written, or ``None`` if no report was missing.
    """
    spark = log.sparkSession
    missing = [
        spec
        for spec in questions
        if not is_complete(spark, f"{output_dir}/{spec.name}")
    ]
    if not missing:
        return None
    for spec in missing:
        check_output_unused(spark, f"{output_dir}/{spec.name}")
    results = stage(compute_all_reports(log, missing))

    def write(spec: Question) -> None:
        report = results.filter(col("report") == spec.name)
        report = report.select(col("report_key").alias(spec.key_name), *spec.measures)
        write_report(spec.in_report_order(report), f"{output_dir}/{spec.name}")

    run_concurrently(spark, write, missing)
    return results


def skipped_lines(log: DataFrame, questions: Sequence[Question]) -> DataFrame:
    """Count the usable and skipped lines per report, to explain why the reports' totals differ."""
    report_counts = (
        struct(
            lit(spec.name).alias("report"),
            count_if(spec.can_use()).alias("usable_lines"),
            (count("*") - count_if(spec.can_use())).alias("skipped_lines"),
        )
        for spec in questions
    )
    return log.agg(array(*report_counts).alias("rows")).select(inline("rows"))
