"""Pseudonymisation of PII with surrogates that keep text readable and references consistent.

The first pass extracts the corpus's distinct entities. Keyed candidates are generated for each entity until one
collides with neither a real value nor another entity's surrogate. The second pass rewrites the texts. It recomputes
first candidates locally, so only the few entities that needed a retry are joined to the documents.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    when,
)

from logtally.llm.batches import rebatch_by_text_size, iter_matching_texts
from logtally.llm.corpus import select_sanitized_texts
from logtally.llm.personal_data import PII_PREFILTER_PATTERN, Mention, find_mentions
from logtally.llm.surrogate_values import (
    generate_candidate,
    format_id,
    apply_original_layout,
    parse_value_format,
)
from logtally.operators.joins import join_unsalted, join_lookup, with_group_totals
from logtally.sources.scratch import stage, staged_size

_ENTITY_KEYS = ["kind", "value"]
_SLICE_BYTES = 4 << 20
_SPAN = pa.struct([("kind", "string"), ("start", "int32"), ("end", "int32")])
_REWRITTEN_SCHEMA = "doc_id bigint, text string, n_entities int, spans array<struct<kind: string, start: int, end: int>>"


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, distinct entity count and surrogate ``spans``.

    Names, e-mail and IP addresses, and phone, card, bank account and social security numbers are replaced.
    Surrogates preserve kind, script, layout, check digit validity and, for names, gender. The mapping from entities
    to surrogates is one-to-one across the corpus, regardless of how each mention is formatted.

    Anyone with ``key`` can reverse the replacement, so keep it secret. If omitted, a key is derived from the set of
    real values, which is deterministic but only as hard to guess as those values. Intermediate tables in the shared
    directory contain raw PII. Null texts stay null, and texts without PII are unchanged apart from invalid UTF-8.
    Duplicate rows and rows with a null id are rewritten like any other; other columns are not read.
    """
    doc_entities = stage(
        select_sanitized_texts(docs).mapInArrow(
            _extract_entities, "doc_id bigint, kind string, value string"
        )
    )
    entities = stage(doc_entities.select(_ENTITY_KEYS).distinct())
    key = key or _derive_key(entities)
    retried = (
        assign_surrogates(entities, key)
        .filter(col("attempt") > 1)
        .select(*_ENTITY_KEYS, "attempt")
    )
    retries = collect_set(struct(*_ENTITY_KEYS, "attempt")).alias("retries")
    doc_retries = (
        join_lookup(doc_entities, retried, _ENTITY_KEYS).groupBy("doc_id").agg(retries)
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return join_unsalted(texts, doc_retries, ["doc_id"], "left").mapInArrow(
        lambda b: _rewrite_batches(b, key), _REWRITTEN_SCHEMA
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate``, and record the ``attempt`` that succeeded.

    A format is crowded if over a quarter of its values occur in the corpus, as is common for given names. Real
    values cannot be avoided in that case, so they are permuted among themselves. In other formats at least half of
    the candidates are available, so the number of attempts is logarithmic.
    """
    is_crowded = (4 * count("*") > F.max("room")).alias("is_crowded")
    candidates = with_group_totals(
        _generate_candidates(entities, key, 1), ["format"], is_crowded
    )
    reserved = entities.select("kind", col("value").alias("surrogate"))
    assignments = []
    while True:
        # Collision precedence: a candidate from a crowded format, then an existing reservation, then the smallest value.
        rank = when(col("is_crowded"), 0).otherwise(2)
        claims = candidates.select(
            "kind", "surrogate", struct(rank.alias("rank"), "value").alias("claim")
        )
        existing_claims = reserved.withColumn(
            "claim",
            struct(lit(1).alias("rank"), lit(None).cast("string").alias("value")),
        )
        winners = (
            claims.union(existing_claims)
            .groupBy("kind", "surrogate")
            .agg(F.min("claim")["value"].alias("value"))
        )
        assignments.append(
            stage(
                winners.dropna(subset="value").withColumn(
                    "attempt", lit(len(assignments) + 1)
                )
            )
        )
        if (
            staged_size(assignments[-1]).rows
            == staged_size(entities := stage(entities)).rows
        ):
            return reduce(DataFrame.union, assignments).select(
                *_ENTITY_KEYS, "surrogate", "attempt"
            )
        entities = stage(entities.join(assignments[-1], _ENTITY_KEYS, "left_anti"))
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
        candidates = _generate_candidates(
            entities, key, len(assignments) + 1
        ).withColumn("is_crowded", col("room") <= len(assignments) + 2)


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def add_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                _, alphabets = parse_value_format(**row)
                row["surrogate"] = generate_candidate(**row, key=key, attempt=attempt)
                row["format"] = format_id(row["kind"], alphabets)
                row["room"] = min(prod(map(len, alphabets)), 1 << 62)
            yield pa.RecordBatch.from_pylist(rows)

    schema = "kind string, value string, surrogate string, format binary, room bigint"
    return entities.select(_ENTITY_KEYS).mapInArrow(add_candidates, schema)


def _derive_key(entities: DataFrame) -> bytes:
    digest = sha2(concat_ws(" ", *_ENTITY_KEYS), 256)
    parts = (
        bit_xor(conv(substring(digest, 1 + 15 * part, 15), 16, 10).cast("bigint"))
        for part in range(4)
    )
    return repr(tuple(entities.agg(*parts).first())).encode()


def _find_batch_mentions(texts: pa.Array) -> list[list[Mention]]:
    return [
        find_mentions(text) if text else []
        for text in iter_matching_texts(texts, PII_PREFILTER_PATTERN)
    ]


def _extract_entities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct([("doc_id", "int64"), ("kind", "string"), ("value", "string")])
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        doc_mentions = zip(
            batch["doc_id"].to_pylist(), _find_batch_mentions(batch["text"])
        )
        rows = dict.fromkeys(
            (doc_id, m.kind, m.value)
            for doc_id, mentions in doc_mentions
            for m in mentions
        )
        yield pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))


def _rewrite_batches(
    batches: Iterable[pa.RecordBatch], key: bytes
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        [("text", "string"), ("n_entities", "int32"), ("spans", pa.list_(_SPAN))]
    )
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        docs = zip(
            batch["text"].to_pylist(),
            _find_batch_mentions(batch["text"]),
            batch["retries"].to_pylist(),
        )
        rows = [
            _rewrite_text(text, mentions, retries, key) if mentions else (text, 0, [])
            for text, mentions, retries in docs
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type)).add_column(
            0, "doc_id", batch["doc_id"]
        )


def _rewrite_text(
    text: str, mentions: list[Mention], retries: list[dict] | None, key: bytes
) -> tuple[str, int, list]:
    attempts = {
        (retry["kind"], retry["value"]): retry["attempt"] for retry in retries or ()
    }
    entities = {(mention.kind, mention.value) for mention in mentions}
    surrogates = {
        entity: generate_candidate(*entity, key, attempts.get(entity, 1))
        for entity in entities
    }
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        replacement = apply_original_layout(
            text[start:end], kind, surrogates[kind, value]
        )
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), len(entities), spans
