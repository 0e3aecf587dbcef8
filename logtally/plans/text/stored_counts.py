"""A persistent table of n-gram counts, updated incrementally as new text arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logtally.operators.ngrams import explode_ngrams
from logtally.sources.store import Load, Store, Table


def counts_table(n: int) -> Table:
    return Table(
        f"counts_{n}",
        "ngram string, occurrences bigint, first_added date, last_added date",
    )


def upsert_ngram_counts(store: Store, load: Load, lines: DataFrame, n: int = 3) -> None:
    """Upsert the n-gram counts of new lines into the stored table. Skips a load that was already applied."""
    if store.has(load):
        return
    counts = (
        explode_ngrams(lines.select("added_on", "line"), "line", n)
        .groupBy("ngram")
        .agg(
            count("*").alias("occurrences"),
            F.min("added_on").alias("first_added"),
            F.max("added_on").alias("last_added"),
        )
    )
    merge_aggs = [
        F.sum("occurrences").alias("occurrences"),
        F.min("first_added").alias("first_added"),
        F.max("last_added").alias("last_added"),
    ]
    with store.loading(load) as writer:
        writer.merge(counts_table(n), counts, ["ngram"], merge_aggs)
