"""Joins between a large, possibly skewed DataFrame and a lookup table with one or a few rows per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from logtally.session import get_shuffle_partitions
from logtally.sources.scratch import stage, staged_size

# Fewer rows than this do not justify a separate task.
_MIN_ROWS_PER_SALT = 64
# Caps a Bloom filter at 64 million bits. The false positive rate is 1% at 4 million keys and 50% at 30 million.
_MAX_FILTER_WORDS = 1 << 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup`` using null-safe equality. ``how`` must not keep unmatched lookup rows.

    The lookup is broadcast if its measured size allows. Otherwise the hot keys of ``df`` are salted (see
    :func:`find_hot_keys`). To find them, ``df`` is staged and counted, unless the caller passes ``counts`` with
    the key columns and their row ``count``. Either way, ``df`` and ``lookup`` are computed only once.
    """
    lookup = stage(lookup)
    if fits_broadcast(lookup):
        return join_unsalted(df, lookup, keys, how)
    # Unlike a random salt, a row's values and its position in a staged table are deterministic across task retries.
    row_hash = F.hash(spark_partition_id(), *df.columns)
    if counts is None:
        df, row_hash = stage(df), F.hash(monotonically_increasing_id())
        counts = df.select(*keys, lit(1).alias("count"))
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    hot_keys = find_hot_keys(
        counts.groupBy(key_hash.alias("_hot")).agg(F.sum("count").alias("count"))
    )
    if not staged_size(hot_keys).rows:
        return join_unsalted(df, lookup, keys, how)
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        flagged = side.join(
            broadcast(hot_keys.toDF("_hot", "_salts")), key_hash == col("_hot"), "left"
        )
        return flagged.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = with_salt(df, pmod(row_hash, num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_join(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_unsalted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_lookup` without counting or salting, for keys that cannot be skewed, such as ids."""
    lookup = stage(lookup)
    # Without a hint, the planner would decide whether to broadcast based on the compressed size.
    return _null_safe_join(
        df, lookup.hint("broadcast" if fits_broadcast(lookup) else "merge"), keys, how
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``key`` is in the staged ``keys_df``, plus false positives, without shuffling ``df``.

    Use this before a selective join to keep most rows out of the shuffle. The filter size is capped, so a very
    large key set only raises the false positive rate. ``how="left_anti"`` returns the complement.
    """
    num_words = min(staged_size(keys_df).rows // 4 + 1, _MAX_FILTER_WORDS)
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    word_index = pmod(key_hash, lit(num_words))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom), may_match, how)


def find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the keys whose ``count`` would overload a task, with the number of ``salts`` needed to split each.

    Each salt covers a quarter of the average task's rows. There are therefore fewer than four hot keys per
    shuffle partition, which makes the result safe to broadcast, and evenly distributed keys are not salted.
    """
    num_buckets = 4 * get_shuffle_partitions(counts.sparkSession)
    rows_per_salt = counts.agg(
        greatest(F.sum("count") / num_buckets, lit(_MIN_ROWS_PER_SALT))
    ).scalar()
    salt_counts = counts.withColumn(
        "salts", ceil(col("count") / rows_per_salt).cast("int")
    )
    return stage(salt_counts.filter(col("salts") > 1).drop("count"))


def fits_broadcast(staged_df: DataFrame) -> bool:
    """Return whether a staged table's uncompressed size is within the session's broadcast threshold."""
    threshold = (
        staged_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return staged_size(staged_df).bytes <= threshold


def with_group_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never shuffles a whole group to one task."""
    df = stage(df)
    return join_lookup(df, df.groupBy(*keys).agg(*aggs), keys)


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
