"""Pack documents into training sequences with little padding and few document splits.

Spark tokenizes the texts and builds a histogram of piece lengths, whose size is bounded by the sequence capacity.
A cutting-stock linear program over that histogram chooses the packing patterns. Spark then ranks the pieces by
length and maps each rank to a slot in a pattern. A document that fits in one sequence is split only if whole
documents cannot fill the sequences.
"""

import os
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from logtally.functions.arrays import nested_literal, bigint_array_literal
from logtally.llm.corpus import create_literal_df, select_sanitized_texts
from logtally.llm.cutting_stock import (
    Cut,
    Pattern,
    merge_length_classes,
    plan_cuts,
    plan_patterns,
)
from logtally.llm.tokenizing import PIECES_SCHEMA, Encoder, cut_into_pieces
from logtally.operators.joins import join_unsalted
from logtally.operators.ordering import with_position
from logtally.sources.filesystem import FileSystem
from logtally.sources.scratch import stage

CAPACITY = 4_096
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split the token ids only if they exceed ``capacity``.

    Each piece has a ``doc_id``, ``start``, ``length``, its document's ``doc_tokens``, and ``ids``: unsigned
    little-endian integers of ``id_bytes`` (2 or 4) bytes. A null or empty text yields only the EOS token. Duplicate
    rows and rows with a null id are tokenized like any other, and other columns are not read.

    ``tokenizer_path`` is a local path on the submitting machine, or a URI, of a ``tokenizers`` library file. It
    defaults to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    # A worker deserializes a broadcast once, so the word cache filled by one task is reused by later tasks.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (_read_tokenizer(spark, tokenizer_path), [])
    )

    def tokenize(batches):
        tokenizer_json, word_cache = tokenizer_broadcast.value
        return cut_into_pieces(
            batches, Encoder(tokenizer_json, id_bytes, word_cache), eos_id, capacity
        )

    return select_sanitized_texts(docs).mapInArrow(tokenize, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    length_classes: int = 256,
    max_padding: float = 0.01,
    instead_of_ids: Column | None = None,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces need a ``doc_id``, a ``start`` and a ``length`` from 1 to ``capacity``; other columns pass through.
    The linear program has one constraint per class of similar lengths, up to ``length_classes``. Within a
    class, pieces are ranked by a hash of their id, so the result does not depend on partitioning.

    While the padding fraction of the best patterns exceeds ``max_padding`` (e.g. with pieces just over half a
    sequence long), some pieces and their ``ids`` are split to fill the gaps. Set it to 1 to disable splitting.

    Only identifiers and lengths are sorted; the other columns are shuffled once. To compute the layout without
    shuffling the tokens, pass an expression such as a checksum as ``instead_of_ids`` to replace ``ids``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    for attempt in count():
        rows = (
            pieces
            if instead_of_ids is None
            else pieces.select("*", instead_of_ids).drop("ids")
        )
        rows = stage(
            rows.select(
                monotonically_increasing_id().alias("piece"), struct("*").alias("row")
            )
        )
        piece_sizes = rows.select("piece", "row.doc_id", "row.start", "row.length")
        lengths, demand = merge_length_classes(
            _length_histogram(piece_sizes, capacity), length_classes
        )
        patterns = plan_patterns(lengths, demand, capacity)
        if not (cuts := plan_cuts(lengths, patterns, capacity, max_padding)):
            break
        pieces = stage(
            _apply_cuts(pieces, _length_class(lengths, capacity), cuts, seed=attempt)
        )

    rank_ranges = _assign_rank_ranges(pieces.sparkSession, patterns, demand)
    piece_sizes = piece_sizes.withColumn("class", _length_class(lengths, capacity))
    ranked = with_position(
        piece_sizes,
        ["class", xxhash64("doc_id", "start"), "doc_id", "start", "length", "piece"],
    )
    in_rank_range = (col("class") == col("run_class")) & col("position").between(
        col("first"), col("last")
    )
    sequence_id = col("first_sequence") + call_function(
        "div", col("position") - col("first"), col("each")
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("position"))
    assignments = (
        ranked.join(broadcast(rank_ranges), in_rank_range)
        .withColumn("sequence_id", sequence_id)
        .select(
            "piece",
            "sequence_id",
            (F.sum("length").over(longest_first) - col("length")).alias("offset"),
        )
    )
    return join_unsalted(rows, assignments, ["piece"]).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Each row has ``n_tokens``, the ``doc_ids``, ``starts`` and ``lengths`` of its pieces, and ``ids``. The ``ids``
    are padded to ``capacity`` with ``pad_id``, unless the token count is already a power of two.
    """
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    n_tokens = col("n_tokens")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_size = (
        when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens).otherwise(capacity)
        * id_bytes
    )
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.start").alias("starts"),
            col("pieces.length").alias("lengths"),
            rpad(
                ids, padded_size.cast("int"), lit(pad_id.to_bytes(id_bytes, "little"))
            ).alias("ids"),
        )
    )


def _length_histogram(piece_sizes: DataFrame, capacity: int) -> dict[int, int]:
    histogram = dict(
        piece_sizes.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    return histogram


def _length_class(lengths: np.ndarray, capacity: int) -> Column:
    class_by_length = bigint_array_literal(
        np.searchsorted(lengths, np.arange(capacity + 1)).tolist()
    )
    return get(class_by_length, col("length").cast("int"))


def _apply_cuts(
    pieces: DataFrame, length_class: Column, cuts: dict[int, Cut], seed: int
) -> DataFrame:
    """Split the planned fraction of pieces in each length class, sampling them by hash."""
    cuts_by_class = [
        cuts.get(class_index, Cut(0.0, 1))._asdict()
        for class_index in range(max(cuts) + 1)
    ]
    cut = get(
        nested_literal(cuts_by_class, "array<struct<share: double, part: bigint>>"),
        length_class,
    )
    uniform_hash = xxhash64(lit(seed), "doc_id", "start") / 2.0**64 + 0.5
    length = col("length")
    step = when(uniform_hash < cut["share"], cut["part"]).otherwise(length)

    def slice_piece(offset: Column) -> Column:
        overrides = {
            "start": col("start") + offset,
            "length": least(step, length - offset),
        }
        if "ids" in pieces.columns:
            id_bytes = call_function("div", octet_length("ids"), length)
            overrides["ids"] = substr("ids", offset * id_bytes + 1, step * id_bytes)
        return struct(
            *(overrides.get(name, pieces[name]).alias(name) for name in pieces.columns)
        )

    return pieces.select(
        inline(transform(sequence(lit(0), length - 1, step), slice_piece))
    )


def _assign_rank_ranges(
    spark: SparkSession, patterns: list[Pattern], demand: np.ndarray
) -> DataFrame:
    """Assign each pattern a contiguous rank range per length class it uses. The class count bounds the output size."""
    next_rank = (np.cumsum(demand) - demand + 1).tolist()
    first_sequence = 0
    rank_ranges = []
    for counts, num_sequences in patterns:
        for class_index in np.flatnonzero(counts).tolist():
            pieces_per_sequence = int(counts[class_index])
            first_rank = next_rank[class_index]
            next_rank[class_index] += pieces_per_sequence * num_sequences
            rank_ranges.append(
                (
                    class_index,
                    first_rank,
                    next_rank[class_index] - 1,
                    pieces_per_sequence,
                    first_sequence,
                )
            )
        first_sequence += num_sequences
    schema = "run_class bigint, first bigint, last bigint, each bigint, first_sequence bigint"
    return create_literal_df(spark, rank_ranges, schema)


def _read_tokenizer(spark: SparkSession, path: str | None) -> str:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return FileSystem(spark, uri).read_text(uri)
