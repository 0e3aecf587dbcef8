"""Mix sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is split into blocks, and the mix is a sequence of slots that hold one block each. Block ``j`` (0-based)
of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``.
Each slot is assigned the released block with the earliest deadline. This meets all deadlines (Baruah et al., 1996),
so in any prefix of the mix, each source deviates from its target share by less than one block.

Weights are rounded to integer quotas of a repeating period. Only one period is scheduled, and each block's slot is
derived from it arithmetically, so the sequential work does not grow with the corpus. Rounding only affects the
order: the amount taken from each source is determined by its unrounded weight.
"""

from collections.abc import Mapping
from math import ceil, gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from logtally.functions.arrays import bind_once, nested_literal
from logtally.llm.corpus import stage_for_doc_join, create_literal_df
from logtally.operators.ordering import with_running_sum
from logtally.sources.scratch import stage

# This many slots gives exact quotas for whole percentages and for fractions from 1/2 to 1/10, except sevenths.
PERIOD = 3_600

# The default period is the smallest multiple of PERIOD with at least this many slots per source.
_SLOTS_PER_SOURCE = 100

# A period is scheduled in batches of this many slots, so each batch only needs this many blocks from the queue.
_STRETCH = 128

Weights = Mapping[str | None, float]


def compute_damped_targets(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> dict[str | None, float]:
    """Compute a target size per ``source``, downsampling large sources without oversampling small ones.

    Sources at or below the mean size are kept in full. Larger ones are reduced to ``mean * (size / mean) ** exponent``.
    """
    source_sizes = docs.groupBy("source").agg(F.sum(_row_size(size))).collect()
    mean = sum(source_size for _, source_size in source_sizes) / max(
        len(source_sizes), 1
    )
    return {
        source: min(source_size, mean * (source_size / mean) ** exponent)
        for source, source_size in source_sizes
    }


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    budget: float | None = None,
    size: Column | None = None,
    seed: int = 0,
    period: int | None = None,
) -> DataFrame:
    """Assign each row a position in the mix. Returns ``doc_id``, ``source`` and the following columns.

    - ``weight``: the source's target share, rounded to a whole number of slots in ``period`` (at least one). The
      default period grows with the number of sources.
    - ``block``, ``offset``: the document's start position in its source, which is randomly ordered by ``seed``. A
      block holds ``block_size`` documents, or that many units of ``size`` (e.g. tokens). The minimum row size is 1.
    - ``release``, ``deadline``, ``slot``: the block's scheduling window and assigned slot. Deadline ties are broken
      by source name.
    - ``in_mix``: whether the document starts within its source's unrounded share of ``budget``, which uses the same
      units as ``block_size``. A source that is exhausted early leaves its slots empty. Without a budget, the mix
      ends when the first source is exhausted.

    Null is treated as a regular source. Rows whose source has no positive weight get no slot and are excluded from
    the mix. Duplicate rows and rows with a null id each get their own position. Other columns are not read.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, not {block_size}")
    quotas = allocate_quotas(weights, period)
    cycle_length = sum(quotas.values())
    period_schedule = stage(_schedule_period(docs.sparkSession, quotas))
    source_lookup = broadcast(
        period_schedule.select(col("source").alias("planned"), "lane")
    )
    rows = docs.select("doc_id", "source", _row_size(size).alias("size"))
    rows = rows.join(
        source_lookup, col("source").eqNullSafe(col("planned")), "left"
    ).drop("planned")

    # Compute offsets for all sources in one range-partitioned sort, so large sources are spread across tasks.
    rows = with_running_sum(
        stage(rows), ["lane", xxhash64(lit(seed), "doc_id"), "doc_id", "size"], "size"
    )
    rows = stage(rows.withColumn("before", col("running_sum") - col("size")))
    source_stats = rows.groupBy("lane").agg(
        F.min("before").alias("first"), F.sum("size").alias("supply")
    )
    period_schedule = stage(
        period_schedule.join(source_stats, "lane", "left").fillna({"supply": 0})
    )

    def get_slot(block: Column) -> Column:
        return (
            _floor_div(block, col("quota")) * cycle_length
            + col("slots")[(block % col("quota")).cast("int")]
        )

    start_offset = col("before") - col("first")
    block = _floor_div(start_offset, lit(block_size))
    release = _release_slot(block, col("quota"), cycle_length)
    total_weight = sum(weights[source] for source in quotas)
    shares = [weights[source] / total_weight for source in quotas]
    if budget is None:
        budget = min(
            (
                source_size / shares[source_idx]
                for source_idx, source_size in period_schedule.select(
                    "lane", "supply"
                ).collect()
            ),
            default=0,
        )
    # Round so that floating-point error in an integer target does not include an extra document.
    in_mix = start_offset < get(
        nested_literal([round(share * budget, 6) for share in shares], "array<double>"),
        "lane",
    )
    return rows.join(broadcast(period_schedule.drop("source")), "lane", "left").select(
        "doc_id",
        "source",
        coalesce(col("quota") / max(cycle_length, 1), lit(0.0)).alias("weight"),
        block.alias("block"),
        (start_offset % block_size).alias("offset"),
        release.alias("release"),
        _deadline_slot(block, col("quota"), cycle_length).alias("deadline"),
        get_slot(block).alias("slot"),
        coalesce(in_mix, lit(False)).alias("in_mix"),
    )


def balance_sources(
    docs: DataFrame, exponent: float = 0.5, block_size: int = 4
) -> DataFrame:
    """Run :func:`schedule_sources` with the weights and budget derived from :func:`compute_damped_targets`."""
    targets = compute_damped_targets(docs, exponent)
    return schedule_sources(docs, targets, block_size, budget=sum(targets.values()))


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the documents in the mix, unchanged and in schedule order. Rows sharing an id use its first position."""
    positions = (
        schedule.filter("in_mix")
        .groupBy("doc_id")
        .agg(F.min(struct("slot", "offset")).alias("place"))
    )
    scheduled_docs = docs.select("doc_id", struct("*").alias("row")).join(
        stage_for_doc_join(positions), "doc_id"
    )
    return scheduled_docs.orderBy("place").select("row.*")


def allocate_quotas(
    weights: Weights, period: int | None = None
) -> dict[str | None, int]:
    """Convert positive weights to slots per period using the largest remainder method.

    Each of these sources gets at least one slot, and the quotas are divided by their greatest common divisor.
    """
    sources = sorted(
        (s for s, weight in weights.items() if weight > 0),
        key=lambda s: (s is not None, s),
    )
    if period is None:
        period = PERIOD * ceil(_SLOTS_PER_SOURCE * len(sources) / PERIOD)
    _validate_source_count(len(sources), period)
    total_weight = sum(weights[source] for source in sources)
    exact_quotas = {
        source: weights[source] * period / total_weight for source in sources
    }
    quotas = {source: max(int(share), 1) for source, share in exact_quotas.items()}
    remaining_slots = max(period - sum(quotas.values()), 0)
    for source in sorted(sources, key=lambda s: quotas[s] - exact_quotas[s])[
        :remaining_slots
    ]:
        quotas[source] += 1
    divisor = gcd(*quotas.values())
    return {source: quota // divisor for source, quota in quotas.items()}


def _schedule_period(
    spark: SparkSession, quotas: Mapping[str | None, int]
) -> DataFrame:
    """Schedule one period earliest-deadline-first. Return each source's index (``lane``), ``quota`` and ``slots``."""
    cycle_length = sum(quotas.values())
    num_sources = max(len(quotas), 1)
    source_rows = (
        (source, source_idx, count)
        for source_idx, (source, count) in enumerate(quotas.items())
    )
    sources = create_literal_df(
        spark, source_rows, "source string, lane int, quota bigint"
    )
    block, quota = col("block"), col("quota")
    # Encode each block's priority ("claim") as a single integer that sorts by deadline, then by source index.
    block_priorities = sources.withColumn(
        "block", explode(sequence(lit(0), quota - 1))
    ).select(
        _release_slot(block, quota, cycle_length).alias("slot"),
        (_deadline_slot(block, quota, cycle_length) * num_sources + col("lane")).alias(
            "claim"
        ),
    )
    all_slots = spark.range(cycle_length, numPartitions=1).select("id", lit(None))

    def collect_releases(sort_key: str) -> Column:
        return sort_array(collect_list(struct(sort_key, "released")))["released"].alias(
            "released"
        )

    def make_state(ready_queue: Column, scheduled: Column) -> Column:
        return struct(ready_queue.alias("waiting"), scheduled.alias("order"))

    def drop_first(queue: Column, count: int) -> Column:
        return F.slice(queue, count + 1, F.size(queue))

    def schedule_slot(state: Column, released: Column) -> Column:
        ready_queue = sort_array(concat(state["waiting"], released))
        return bind_once(
            ready_queue,
            lambda queue: make_state(
                drop_first(queue, 1), concat(state["order"], F.slice(queue, 1, 1))
            ),
        )

    def schedule_batch(state: Column, released: Column) -> Column:
        def merge_batch_state(batch_state: Column) -> Column:
            ready_queue = sort_array(
                concat(batch_state["waiting"], drop_first(state["waiting"], _STRETCH))
            )
            return make_state(
                ready_queue, concat(state["order"], array(batch_state["order"]))
            )

        return aggregate(
            released,
            make_state(F.slice(state["waiting"], 1, _STRETCH), empty_array),
            schedule_slot,
            merge_batch_state,
        )

    empty_array = nested_literal([], "array<bigint>")
    releases_by_slot = (
        block_priorities.union(all_slots)
        .groupBy("slot")
        .agg(collect_list("claim").alias("released"))
    )
    batches = releases_by_slot.groupBy(
        _floor_div(col("slot"), lit(_STRETCH)).alias("stretch")
    ).agg(collect_releases("slot"))
    scheduled = aggregate(
        "released",
        make_state(empty_array, nested_literal([], "array<array<bigint>>")),
        schedule_batch,
    )["order"]
    slot_assignments = batches.agg(collect_releases("stretch")).select(
        posexplode_outer(flatten(scheduled)).alias("slot", "claim")
    )
    slots_by_source = slot_assignments.groupBy(
        (col("claim") % num_sources).cast("int").alias("lane")
    )
    return sources.join(
        broadcast(slots_by_source.agg(sort_array(collect_list("slot")).alias("slots"))),
        "lane",
    )


def _release_slot(block: Column, quota: Column, cycle_length: int) -> Column:
    return _floor_div(block * cycle_length, quota)


def _deadline_slot(block: Column, quota: Column, cycle_length: int) -> Column:
    return _floor_div((block + 1) * cycle_length + quota - 1, quota)


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _row_size(size: Column | None) -> Column:
    return (lit(1) if size is None else greatest(size, lit(1))).cast("bigint")


def _validate_source_count(num_sources: int, period: int) -> None:
    if num_sources > period:
        raise ValueError(
            f"there are more sources than the period of {period} has slots; choose a longer one"
        )
