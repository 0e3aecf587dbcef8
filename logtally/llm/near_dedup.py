"""Near-duplicate detection by weighted Jaccard similarity of word shingles, using DartMinHash LSH with exact checks.

1. Compute a signature per text and split it into bands. Texts with identical shingles share one representative.
2. Group the texts in each LSH bucket under its ``host``, the smallest id in the bucket. A pair that shares many
   buckets usually has a single host, so a text is shuffled a few times rather than once per band or pair.
3. Split each host's candidates into blocks of bounded size. Cluster each block, together with its host, by exact
   similarity and emit a spanning forest. This resolves a large group of true near duplicates in linear time.
4. If the blocks of one host still contain different clusters, compare them with each other so no candidate is
   missed. An exact bound first prunes texts with too many unique shingles, so a large group that only shares
   boilerplate is also resolved in linear time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logtally.llm.batches import derive_hashes, rebatch_by_text_size
from logtally.llm.corpus import (
    stage_for_doc_join,
    filter_documents_by_id,
    select_sanitized_texts,
)
from logtally.llm.darts import (
    lsh_band_keys,
    dart_minhash_signatures,
    cluster_similar_sets,
    build_shingle_sets,
)
from logtally.operators.graphs import with_component
from logtally.operators.joins import apply_bloom_filter, join_lookup, with_group_totals
from logtally.sources.scratch import stage, staged_size

# Bytes of text per batch and per shard when counting shingles.
_SHARD_BYTES = 4 << 20


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair at similarity ``s`` is missed with probability ``(1 - s ** band_rows) ** bands``: by default 7 in 100,000
    at the threshold and 5 in 10 billion at 0.9. A block holds about ``block_texts`` texts or ``block_bytes``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    block_texts: int = 128
    block_bytes: int = 2 << 20


def find_near_duplicates(
    docs: DataFrame, similarity: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates and return one row per ``doc_id`` with ``class_id``, ``class_size`` and ``kept``.

    A cluster is a connected component of similar pairs. Its ``class_id`` is its smallest id, which is also the
    document that is kept. Full texts are compared, ignoring case and spacing. Null and empty texts form one
    cluster, and a text shorter than a shingle only matches texts with the same words. Rows that share an id are
    treated as one document, rows with a null id are dropped, and other columns are not read.
    """
    texts = select_sanitized_texts(docs).dropna(subset="doc_id")
    schema = "doc_id bigint, bytes bigint, weight double, content binary, buckets array<bigint>"
    signatures = stage(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, similarity), schema
        )
    )
    content_groups = stage(
        signatures.groupBy("content").agg(
            F.min("doc_id").alias("original"), count("*").alias("count")
        )
    )
    members = stage(
        join_lookup(
            signatures, content_groups, ["content"], counts=content_groups
        ).drop("content", "count")
    )

    candidates = _find_lsh_candidates(members.filter(col("doc_id") == col("original")))
    candidates = stage(
        with_group_totals(
            candidates, ["host"], _blocks_needed(lit(True), similarity).alias("blocks")
        )
    )
    candidate_ids = stage(
        candidates.select("doc_id").union(candidates.select("host")).distinct()
    )
    texts = stage(
        apply_bloom_filter(texts, candidate_ids, "doc_id")
        .join(stage_for_doc_join(candidate_ids), "doc_id", "left_semi")
        .distinct()
    )

    tile_assignments = candidates.select(
        "host", array(_block("blocks")).alias("tile"), "doc_id"
    )
    tile_assignments = tile_assignments.union(
        tile_assignments.select("host", "tile", "host").distinct()
    )
    clusters = with_component(
        members.select("doc_id", "original"),
        "original",
        _links(tile_assignments, texts, similarity),
    )
    clusters = stage(clusters.select("doc_id", col("component").alias("class")))

    multi_block_candidates = stage(candidates.filter(col("blocks") > 1).drop("blocks"))
    if staged_size(multi_block_candidates).rows:
        clusters = _link_across_blocks(
            multi_block_candidates, clusters, texts, similarity
        )

    clusters = clusters.groupBy("doc_id").agg(F.min("class").alias("class"))
    labeled = with_group_totals(
        clusters,
        ["class"],
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
    )
    return labeled.select(
        "doc_id",
        "class_id",
        "class_size",
        (col("doc_id") == col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one unchanged row for each cluster found by :func:`find_near_duplicates`."""
    return filter_documents_by_id(
        docs, find_near_duplicates(docs, similarity).filter("kept")
    )


def _find_lsh_candidates(representatives: DataFrame) -> DataFrame:
    """Pair each text with the ``host`` (smallest id) of each of its LSH buckets, excluding self-pairs."""
    entries = representatives.select("doc_id", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("host"), count("*").alias("count")
    )
    buckets = stage(buckets.filter(col("count") > 1))
    pairs = join_lookup(entries, buckets, ["bucket"], counts=buckets).filter(
        col("doc_id") != col("host")
    )
    return (
        pairs.select("doc_id", "host")
        .distinct()
        .join(representatives.select("doc_id", "bytes", "weight"), "doc_id")
    )


def _blocks_needed(condition: Column, similarity: NearDedupConfig) -> Column:
    by_bytes = F.sum(when(condition, col("bytes"))) / similarity.block_bytes
    return least(
        ceil(greatest(count_if(condition) / similarity.block_texts, by_bytes)),
        count_if(condition),
    )


def _block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks_col)


def _links(
    seats: DataFrame, texts: DataFrame, similarity: NearDedupConfig
) -> DataFrame:
    """Join texts to the tile assignments in ``seats`` and return a spanning forest of each tile's similarity graph."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        roots = cluster_similar_sets(
            build_shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words),
            similarity.threshold,
        )
        forest = pa.table(
            {"source": tile["doc_id"], "target": tile["doc_id"].take(roots)}
        )
        return forest.filter(roots != np.arange(len(roots)))

    tiles = join_lookup(seats, texts, ["doc_id"]).groupBy("host", "tile")
    return tiles.applyInArrow(build_spanning_forest, "source bigint, target bigint")


def _link_across_blocks(
    candidates: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    similarity: NearDedupConfig,
) -> DataFrame:
    """Merge clusters that are connected only by candidates in different blocks of the same host."""
    candidates = stage(candidates.join(clusters, "doc_id"))
    has_multiple_clusters = (F.min("class") < F.max("class")).alias("is_divided")
    host_stats = candidates.groupBy("host").agg(
        F.min("weight").alias("lightest"), has_multiple_clusters
    )
    candidates = stage(
        join_lookup(candidates, host_stats.filter("is_divided"), ["host"])
    )
    if not staged_size(candidates).rows:
        return clusters

    # Similar texts overlap by at least t / (1 + t) of their combined weight, and their weight ratio is at least t.
    t, weight = similarity.threshold, col("weight")
    min_overlap = t / (1 + t) * (weight + greatest(t * weight, "lightest"))
    candidates = candidates.join(
        _unique_shingle_weights(candidates, texts, similarity), "doc_id", "left"
    ).fillna({"unshared": 0})
    candidates = stage(
        candidates.filter(weight - col("unshared") >= min_overlap - 1e-6)
    )
    tile_assignments = stage(
        _assign_cross_class_tiles(
            candidates.select("host", "doc_id", "bytes", "class"), similarity
        )
    )
    if not staged_size(tile_assignments).rows:
        return clusters

    edges = _links(tile_assignments, texts, similarity).distinct()
    candidate_clusters = candidates.select("doc_id", "class").distinct()
    for endpoint in ("source", "target"):
        edges = (
            join_lookup(edges, candidate_clusters.toDF(endpoint, "class"), [endpoint])
            .withColumn(endpoint, col("class"))
            .drop("class")
        )
    return with_component(clusters, "class", edges).select(
        "doc_id", col("component").alias("class")
    )


def _assign_cross_class_tiles(
    candidates: DataFrame, similarity: NearDedupConfig
) -> DataFrame:
    """Assign each host's candidates to tiles (block pairs) so that any two from different clusters share a tile.

    Blocks of the largest cluster are never paired with each other.
    """
    cluster_sizes = candidates.groupBy("host", "class").count()
    largest_clusters = cluster_sizes.groupBy("host").agg(
        F.max(struct("count", "class"))["class"].alias("largest")
    )
    in_other_cluster = col("class") != col("largest")
    num_other_blocks = _blocks_needed(in_other_cluster, similarity)
    num_largest_blocks = _blocks_needed(~in_other_cluster, similarity)
    candidates = join_lookup(candidates, largest_clusters, ["host"])
    candidates = with_group_totals(
        candidates,
        ["host"],
        num_other_blocks.alias("outer"),
        num_largest_blocks.alias("inner"),
    )
    block_id = when(in_other_cluster, _block("outer")).otherwise(
        col("outer") + _block("inner")
    )
    num_paired_blocks = when(in_other_cluster, col("outer") + col("inner")).otherwise(
        col("outer")
    )
    return (
        candidates.filter(col("outer") > 0)
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select("host", sort_array(array(block_id, "partner")).alias("tile"), "doc_id")
    )


def _unique_shingle_weights(
    candidates: DataFrame, texts: DataFrame, similarity: NearDedupConfig
) -> DataFrame:
    """Sum the weights of each candidate's shingles that occur in no other candidate, as ``unshared``."""
    (total_bytes,) = (
        candidates.select("doc_id", "bytes").distinct().agg(F.sum("bytes")).first()
    )
    num_shards = (
        total_bytes // _SHARD_BYTES + texts.sparkSession.sparkContext.defaultParallelism
    )

    def shard_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SHARD_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            entries = _deduplicate_shingles(
                shingle_sets.elements.view(np.int64),
                batch["doc_id"].take(shingle_sets.owners()),
                shingle_sets.weights,
            )
            entries = entries.append_column(
                "shard", [entries["shingle"].to_numpy() % num_shards]
            )
            by_shard = entries.group_by("shard").aggregate(
                [(name, "list") for name in ("shingle", "doc_id", "weight")]
            )
            yield from by_shard.to_batches()

    def sum_unique_weights(shard: pa.Table) -> pa.Table:
        shingles, ids, weights = (
            pc.list_flatten(column) for column in shard.drop_columns("shard").columns
        )
        entries = _deduplicate_shingles(shingles.to_numpy(), ids, weights.to_numpy())
        sums = entries.group_by("doc_id").aggregate([("weight", "sum")])
        return sums.filter(pc.field("weight_sum") > 0)

    shard_schema = "shard bigint, shingle_list array<bigint>, doc_id_list array<bigint>, weight_list array<double>"
    return (
        texts.join(
            stage_for_doc_join(candidates.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        .mapInArrow(shard_shingles, shard_schema)
        .groupBy("shard")
        .applyInArrow(sum_unique_weights, "doc_id bigint, weight_sum double")
        .groupBy("doc_id")
        .agg(F.sum("weight_sum").alias("unshared"))
    )


def _deduplicate_shingles(
    shingles: np.ndarray, ids: pa.Array, weights: np.ndarray
) -> pa.Table:
    """Return one row per shingle, with zero weight if it repeats. This limits shuffle volume for frequent shingles."""
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return pa.table(
        {
            "shingle": distinct,
            "doc_id": ids.take(first_indices),
            "weight": weights[first_indices] * (counts == 1),
        }
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's byte size, total weight, 128-bit hash of its weighted shingles, and LSH band keys."""
    for batch in rebatch_by_text_size(batches):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        band_keys = lsh_band_keys(
            dart_minhash_signatures(
                shingle_sets, similarity.bands * similarity.band_rows
            ),
            similarity.bands,
        )
        shingle_hashes = derive_hashes(
            shingle_sets.elements, shingle_sets.weights.view(np.int64)
        )
        content_hashes = np.column_stack(
            [
                shingle_sets.sums(shingle_hashes),
                shingle_sets.sums(derive_hashes(shingle_hashes, 0)),
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "weight": shingle_sets.sums(shingle_sets.weights),
                "content": pa.array(
                    [row.tobytes() for row in content_hashes], pa.binary()
                ),
                "buckets": pa.array(
                    list(band_keys.view(np.int64)), pa.list_(pa.int64())
                ),
            }
        )
