"""Next-page prediction for prefetching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from logtally.functions.measures import sum_or_zero
from logtally.operators.ranking import top_per_group
from logtally.sources.access_log import page_transitions


def predict_next_pages(log: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent next pages for each page (a first-order Markov model)."""
    top_transitions = top_per_group(
        page_transitions(log), ["source"], [desc("weight"), "target"], k, "guess_rank"
    )
    return top_transitions.select(
        col("source").alias("page"), "guess_rank", col("target").alias("next_page")
    )


def evaluate_predictions(predictions: DataFrame, log: DataFrame) -> DataFrame:
    """Count the log's page transitions (``moves``) and those that were correctly predicted (``guessed``)."""
    predictions = predictions.withColumnsRenamed(
        {"page": "source", "next_page": "target"}
    )
    return (
        page_transitions(log)
        .join(predictions, ["source", "target"], "left")
        .agg(
            sum_or_zero("weight").alias("moves"),
            sum_or_zero(when(col("guess_rank").isNotNull(), col("weight"))).alias(
                "guessed"
            ),
        )
    )
