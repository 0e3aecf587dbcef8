"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

Documents are grouped by their first chunk of bytes, and each group is split by successive chunks until it has a
single member or no bytes remain. Texts that end up in the same group are byte-identical, so there is no risk of
hash collisions. The chunk size grows geometrically, so the number of passes is logarithmic in the length of the
longest duplicated text.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    when,
)

from logtally.llm.corpus import filter_documents_by_id, text_or_empty
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import stage

FIRST_CHUNK_BYTES = 32
CHUNK_GROWTH_FACTOR = 32


def find_exact_duplicates(
    docs: DataFrame,
    first_digit: int = FIRST_CHUNK_BYTES,
    growth_factor: int = CHUNK_GROWTH_FACTOR,
) -> DataFrame:
    """Return all rows without ``text``, adding or replacing the ``keep_id``, ``group_size`` and ``kept`` columns.

    Rows with byte-identical text form a group, and the largest ``doc_id`` in each group is kept. Null text is
    treated as empty, and null ids sort lowest. Repeated rows each count towards ``group_size`` and get the same
    ``kept`` value. ``first_digit`` is the size of the first chunk in bytes.

    Groups are never collected: each pass counts chunks with partial aggregation and attaches the results with a
    salted join. After the first pass, only the remaining bytes of unresolved texts are staged and shuffled.
    """
    if first_digit < 1 or growth_factor < 1:
        raise ValueError("digits must have at least one byte and must not shrink")
    passthrough_df = docs.drop("text", "keep_id", "group_size", "kept")
    text = text_or_empty().cast("binary")
    # Texts of different lengths cannot be duplicates, so use the byte length as the initial group key.
    rows = docs.select(
        struct(passthrough_df["*"]).alias("row"),
        octet_length(text).cast("bigint").alias("group"),
        text.alias("rest"),
    )
    resolved_dfs, chunk_size = [], first_digit
    while True:
        rows, all_resolved = _split_by_next_chunk(rows, chunk_size)
        resolved_dfs.append(rows.filter(col("rest").isNull()))
        if all_resolved:
            break
        rows = rows.filter(col("rest").isNotNull())
        chunk_size = min(chunk_size * growth_factor, 1 << 30)
    is_kept = col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return reduce(DataFrame.union, resolved_dfs).select(
        "row.*", "keep_id", "group_size", is_kept
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` unchanged. Rows with a null id are dropped."""
    return filter_documents_by_id(
        docs, find_exact_duplicates(docs.select("doc_id", "text")).filter("kept")
    )


def _split_by_next_chunk(rows: DataFrame, chunk_size: int) -> tuple[DataFrame, bool]:
    """Split each group by its next chunk, returning the regrouped rows and whether all subgroups are resolved.

    A subgroup is resolved, and its ``rest`` set to null, once it has a single member or no bytes remain.
    """
    chunk = substr("rest", lit(1), lit(chunk_size))
    remaining_bytes = substr("rest", lit(chunk_size + 1))
    rows = rows.select(
        "row", "group", chunk.alias("digit"), remaining_bytes.alias("rest")
    )
    subgroups = stage(
        rows.groupBy("group", "digit")
        .agg(
            F.max("row.doc_id").alias("keep_id"),
            count("*").alias("count"),
            ((count("*") > 1) & (F.max(octet_length("rest")) > 0)).alias("in_doubt"),
        )
        .withColumn("subgroup", monotonically_increasing_id())
    )
    regrouped_df = join_lookup(
        rows, subgroups, ["group", "digit"], counts=subgroups
    ).select(
        "row",
        col("subgroup").alias("group"),
        when(col("in_doubt"), col("rest")).alias("rest"),
        "keep_id",
        col("count").alias("group_size"),
    )
    return stage(regrouped_df), subgroups.filter("in_doubt").isEmpty()
