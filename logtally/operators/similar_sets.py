"""Single-linkage clustering of sets by Jaccard similarity, without an all-pairs comparison.

The result is exact, because each step prunes only pairs that cannot change the clusters:

1. Deduplicate identical sets.
2. Apply prefix filtering (Chaudhuri et al., 2006): similar sets must share one of their rarest items.
3. Cluster most sets that share a hot item with a few comparisons each, then skip pairs that are already in
   the same cluster. The remaining sets must share two hot items (based on Wang et al., 2012).
4. Bound the similarity of the remaining pairs by size, prefix position and bit signature (Sandes et al., 2017).
5. Verify the candidate pairs item by item. A set is never collected into a single row.
"""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    md5,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from logtally.functions.measures import max_by_weight, widen_integer
from logtally.operators.graphs import with_component
from logtally.operators.joins import join_lookup, with_group_totals
from logtally.operators.ranking import top_per_group
from logtally.sources.scratch import stage, staged_size

CROWD = 100
ANCHORS_PER_HOT_ITEM = 32
ANCHORS_PER_SET = 4
SETS_PER_TILE = 1_000
ITEMS_PER_CHUNK = 10_000
_OVERLAP_PER_CLASS = 8
_SIGNATURE = tuple(f"bits_{word}" for word in range(4))
_PROFILE = ("set_id", "size", *_SIGNATURE)


def cluster_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return each owner's set ``size`` and ``component``, given distinct (``owner``, ``item``) rows.

    Two sets are linked if their Jaccard similarity is at least ``threshold``. Owners with fewer than
    ``min_size`` items are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    members = stage(members)
    profiles = stage(_build_set_profiles(members).filter(col("size") >= min_size))
    items = stage(join_lookup(members, profiles, ["owner"]).drop("owner").distinct())
    prefix_items = stage(_select_prefix_items(items, threshold))
    hot_items = stage(_find_hot_items(prefix_items))
    edges = stage(
        _verify_pairs(
            _anchor_pairs(prefix_items, hot_items, threshold), items, threshold
        )
    )
    keys = stage(
        _prefix_keys(
            with_component(prefix_items, "set_id", edges), hot_items, threshold
        )
    )
    candidate_pairs = _pairs_across_groups(keys, threshold).filter(
        _is_candidate_pair(threshold)
    )
    edges = edges.union(_verify_pairs(candidate_pairs, items, threshold))
    return with_component(profiles, "set_id", edges).select(
        "owner", "size", "component"
    )


def _build_set_profiles(members: DataFrame) -> DataFrame:
    """Compute each owner's 128-bit content-based set id, set size and signature (the parity of 256 hash buckets)."""
    hash_sums = (F.sum(widen_integer(xxhash64(lit(seed), "item"))) for seed in (1, 2))
    word_index = pmod(xxhash64("item"), lit(len(_SIGNATURE)))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("item"), lit(64))
    )
    return members.groupBy("owner").agg(
        md5(concat_ws(" ", *hash_sums)).alias("set_id"),
        count("*").alias("size"),
        *(
            bit_xor(when(word_index == i, bit).otherwise(0)).alias(name)
            for i, name in enumerate(_SIGNATURE)
        ),
    )


def _select_prefix_items(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Select enough of each set's rarest items that similar sets share more than :func:`_num_hash_classes` of them.

    Items are ordered and selected by rarity bucket, so the window processes a bounded number of rows per set.
    ``left`` counts the set's items in this and later buckets. Items unique to one set cannot match and are dropped.
    """
    rarity = floor(log2("sets") * 4) * 1_024 + pmod(F.hash("item"), lit(1_024))
    items = stage(
        with_group_totals(items, ["item"], count("*").alias("sets")).withColumn(
            "rarity", rarity
        )
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("rarity"))
    )
    max_overlap = col("left") + _num_hash_classes(_size_band(col("size")), threshold)
    prefixes = (
        items.groupBy("set_id", "size", "rarity")
        .count()
        .withColumn("left", suffix_size)
        .filter(
            max_overlap * threshold.denominator >= col("size") * threshold.numerator
        )
        .select("set_id", "rarity", "left")
    )
    return (
        items.filter(col("sets") > 1)
        .join(prefixes, ["set_id", "rarity"])
        .select("item", "left", *_PROFILE)
    )


def _size_band(size: Column) -> Column:
    """Round ``size`` down to a power of two."""
    return call_function("shiftleft", lit(1).cast("bigint"), length(F.bin(size)) - 1)


def _num_hash_classes(band: Column, threshold: Fraction) -> Column:
    """Return the number of item hash classes, n. Among any n + 1 common items, two must share a class.

    ``band`` is the smaller set's size band. The class count grows with it, which keeps the number of pairs within
    classes linear in the set size. The result is 0 if a single common item could make two sets similar.
    """
    min_overlap = band * threshold.numerator / threshold.denominator
    return when(min_overlap > 1, ceil(min_overlap / _OVERLAP_PER_CLASS)).otherwise(0)


def _prefix_keys(
    rare: DataFrame, hot_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build blocking keys: one per non-hot prefix item and one per pair of hot items in the same hash class.

    Similar sets share at least one key. Item pairs are generated for every size band that a smaller matching set
    could be in. ``reach`` is an upper bound on the overlap of two sets if this is the first key they share.
    """
    rare = join_lookup(
        rare, hot_items.select("item", lit(True).alias("is_crowded")), ["item"], "left"
    )
    max_band = _size_band(col("size"))
    min_band = _size_band(
        ceil(col("size") * threshold.numerator / threshold.denominator)
    )
    shifts = sequence(lit(0), length(F.bin(max_band)) - length(F.bin(min_band)))
    bands = explode(
        transform(shifts, lambda n: call_function("shiftright", max_band, n))
    )
    num_classes = _num_hash_classes(col("band"), threshold)
    entries = rare.withColumn("band", bands).withColumns(
        {"key": xxhash64("item"), "reach": col("left") + num_classes}
    )
    needs_pair_key = col("is_crowded").isNotNull() & (num_classes > 0)
    entries = stage(
        entries.withColumn("class", when(needs_pair_key, pmod("key", num_classes)))
    )
    set_cols = ["component", *_PROFILE, "band"]
    pair_keys = (
        entries.dropna(subset="class")
        .groupBy(*set_cols, "class")
        .agg(sort_array(collect_list(struct("key", "reach"))).alias("items"))
        .select("*", posexplode("items").alias("place", "one"))
        .withColumn("other", explode(F.slice("items", 1, col("place"))))
        .select(
            *set_cols,
            xxhash64("one.key", "other.key"),
            least("one.reach", "other.reach"),
        )
    )
    return (
        entries.filter(col("class").isNull())
        .select(*set_cols, "key", "reach")
        .union(pair_keys)
    )


def _find_hot_items(rare: DataFrame) -> DataFrame:
    """Return the prefix items shared by many sets, each with a bounded random sample of those sets as ``anchors``."""
    sample_hash = xxhash64("item", "set_id")
    return (
        rare.groupBy("item", pmod(sample_hash, lit(ANCHORS_PER_HOT_ITEM)))
        .agg(
            min_by(struct(*_PROFILE), sample_hash).alias("anchor"),
            count("*").alias("sets"),
        )
        .groupBy("item")
        .agg(collect_list("anchor").alias("anchors"), F.sum("sets").alias("sets"))
        .filter(col("sets") >= CROWD)
    )


def _anchor_pairs(
    rare: DataFrame, hot_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set with the most promising anchors of its hot items. Matches missed here are found later."""
    pairs = (
        join_lookup(rare, hot_items, ["item"])
        .withColumn("other", explode("anchors"))
        .filter((col("set_id") != col("other.set_id")) & _may_be_similar(threshold))
        .select(
            "set_id", "size", "other", _difference_lower_bound().alias("differences")
        )
    )
    order_by = ["differences", xxhash64("set_id", "other.set_id")]
    return top_per_group(pairs, ["set_id"], order_by, ANCHORS_PER_SET, "_rank")


def _pairs_across_groups(keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the ``other`` sets that share a blocking key and could be the larger set of a match.

    Members of a key's largest component are never paired with each other, and the pairs of a hot key are
    split into tiles to spread them across tasks.
    """
    key_cols, size = ["band", "key"], col("size")
    can_be_smaller = (col("band") == _size_band(size)) & _can_reach_threshold(
        col("reach"), 2 * size, threshold
    )
    component_stats = keys.groupBy(*key_cols, "component").agg(
        count("*").alias("sets"), F.min(when(can_be_smaller, size)).alias("smallest")
    )
    shared_keys = component_stats.groupBy(key_cols).agg(
        max_by_weight("component", "sets").alias("largest"),
        F.min("smallest").alias("smallest"),
        F.sum("sets").alias("count"),
        count("*").alias("components"),
    )
    shared_keys = stage(
        shared_keys.filter((col("components") > 1) & col("smallest").isNotNull())
    )
    keys = join_lookup(keys, shared_keys, key_cols, counts=shared_keys)
    keys = stage(
        keys.filter(
            _can_reach_threshold(col("reach"), size + col("smallest"), threshold)
        )
    )

    num_tiles = ceil(col("count") / SETS_PER_TILE)
    not_in_largest = col("component") != col("largest")
    tile_id = pmod(xxhash64("set_id"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    smaller = keys.filter(can_be_smaller).withColumns(
        {"side": not_in_largest, "tile_row": tile_id}
    )
    sides = explode(when(not_in_largest, lit([True, False])).otherwise(lit([True])))
    other = struct("component", "reach", *_PROFILE).alias("other")
    larger = keys.withColumn("side", sides).select(
        *key_cols,
        "side",
        other,
        all_tiles.alias("tile_row"),
        tile_id.alias("tile_column"),
    )
    return smaller.withColumn("tile_column", all_tiles).join(
        larger, [*key_cols, "side", "tile_row", "tile_column"]
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    is_ordered = struct("size", "set_id") < struct("other.size", "other.set_id")
    is_feasible = _can_reach_threshold(
        least("reach", "other.reach"), col("size") + col("other.size"), threshold
    )
    return (
        is_feasible
        & _may_be_similar(threshold)
        & is_ordered
        & (col("component") != col("other.component"))
    )


def _can_reach_threshold(
    common: Column, total_size: Column, threshold: Fraction
) -> Column:
    return _is_similar(total_size, total_size - 2 * common, threshold)


def _difference_lower_bound() -> Column:
    """Return a lower bound on the symmetric difference, from the set sizes and the signatures' Hamming distance."""
    hamming = reduce(
        add,
        (bit_count(col(name).bitwiseXOR(col(f"other.{name}"))) for name in _SIGNATURE),
    )
    return greatest(hamming, F.abs(col("size") - col("other.size")))


def _may_be_similar(threshold: Fraction) -> Column:
    return _is_similar(
        col("size") + col("other.size"), _difference_lower_bound(), threshold
    )


def _is_similar(total_size: Column, diff_size: Column, threshold: Fraction) -> Column:
    return (total_size - diff_size) * threshold.denominator >= (
        total_size + diff_size
    ) * threshold.numerator


def _verify_pairs(pairs: DataFrame, items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose exact similarity meets ``threshold``, as edges. Large sets are compared in chunks."""
    num_chunks = ceil(col("size") / ITEMS_PER_CHUNK)
    pairs = pairs.select(
        col("set_id").alias("source"),
        col("other.set_id").alias("target"),
        (col("size") + col("other.size")).alias("sizes"),
        explode(sequence(lit(0), num_chunks - 1)).alias("chunk"),
    )
    pairs = stage(pairs.distinct())
    if not staged_size(pairs).rows:
        return pairs.select("source", "target")
    source_items = items.select(
        col("set_id").alias("source"),
        pmod(xxhash64("item"), num_chunks).alias("chunk"),
        "item",
    )
    # An anchor can be the target of every set that shares a hot item, so each of its items may be a hot join key.
    target_items = items.select(col("set_id").alias("target"), "item")
    probe_counts = stage(
        join_lookup(target_items, pairs.groupBy("target").count(), ["target"])
    )
    probes = join_lookup(pairs, source_items, ["source", "chunk"])
    return (
        join_lookup(
            probes, probe_counts, ["target", "item"], "left_semi", counts=probe_counts
        )
        .groupBy("source", "target", "sizes")
        .count()
        .filter(_is_similar(col("sizes"), col("sizes") - 2 * col("count"), threshold))
        .select("source", "target")
    )
