"""Secret detection using known patterns and statistical randomness tests.

Every long run of encoded characters is a candidate and goes through a battery of randomness tests. Identifiers,
paths and placeholders fail the tests, while keys pass. Rejection thresholds are computed over the whole corpus with
the Benjamini-Hochberg procedure, stratified by encoding and power-of-two length bucket, since the tests have far
less power on short tokens than on long ones.
"""

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    transform,
    try_element_at,
)

from logtally.functions.arrays import nested_literal
from logtally.llm.batches import rebatch_by_text_size, iter_matching_texts
from logtally.llm.corpus import select_sanitized_texts
from logtally.llm.randomness import randomness_p_value, infer_encoding
from logtally.sources.scratch import stage

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

_ENCODED = "[A-Za-z0-9+/_-]{20,}"
_ALPHANUMERIC = "[A-Za-z0-9]{20,}"
# Every finding contains a match for this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = f"{_ENCODED}|{PATTERNS['assign'][0]}"
# Runs with a p-value below this are split and retested, as they may contain a key after a prefix or inside a path.
_SPLIT_THRESHOLD = 1e-3
# P-values are rounded up to log-scale levels (_STEPS per halving, down to 2 ** -64) to keep their histogram small.
_STEPS, _HALVINGS = 8, 64

_FINDING_TYPE = pa.struct(
    [
        ("kind", "string"),
        ("start", "int32"),
        ("end", "int32"),
        ("secret_start", "int32"),
    ]
    + [("encoding", "string"), ("p_value", "float64"), ("digest", "binary")]
)
_FINDINGS_SCHEMA = """doc_id bigint, findings array<struct<
    kind: string, start: int, end: int, secret_start: int, encoding: string, p_value: double, digest: binary>>"""


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int
    encoding: str | None = None
    p_value: float | None = None
    digest: bytes | None = None


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id`` and ``findings``, sorted by start, then ``KINDS`` order.

    A finding has a ``kind``, a code point span from ``start`` to ``end`` (exclusive), and a ``secret_start`` offset
    that skips any keyword. Pattern matches are leftmost and non-overlapping within a kind, and are always reported.
    A ``random`` finding also has its ``encoding`` and the combined ``p_value`` of the randomness tests.

    The false discovery rate applies to rejected candidates: of the distinct tokens rejected as non-random, the
    expected fraction that is actually random is at most ``false_discovery_rate``. A null or empty text has no
    findings, duplicate rows are preserved and do not affect the thresholds, and other columns are not read.
    """
    scanned = stage(
        select_sanitized_texts(docs).mapInArrow(_scan_batches, _FINDINGS_SCHEMA)
    )
    candidates = scanned.select(explode("findings").alias("finding")).filter(
        col("finding.kind") == RANDOM
    )
    cutoffs = nested_literal(
        dict(compute_rejection_levels(candidates, false_discovery_rate).collect()),
        "map<string, int>",
    )

    def should_report(finding: Column) -> Column:
        is_rejected = _p_value_level(finding) >= try_element_at(
            cutoffs, _stratum(finding)
        )
        return ~coalesce(is_rejected, lit(False))

    findings = transform(
        F.filter("findings", should_report),
        lambda finding: finding.dropFields("digest"),
    )
    return scanned.select("doc_id", findings.alias("findings"))


def compute_rejection_levels(
    candidates: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the level of the largest significant p-value per stratum, using Benjamini-Hochberg on a histogram."""
    finding = col("finding")
    tokens = candidates.select(
        _stratum(finding).alias("stratum"),
        _p_value_level(finding).alias("level"),
        "finding.digest",
    )
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    return (
        tokens.distinct()
        .groupBy("stratum", "level")
        .count()
        .withColumn(
            "is_significant",
            F.pow(2.0, -col("level") / _STEPS)
            <= false_discovery_rate * cumulative_fraction,
        )
        .filter("is_significant")
        .groupBy("stratum")
        .agg(F.min("level"))
    )


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])),
        ",",
    )


def _stratum(finding: Column) -> Column:
    return concat(
        finding["encoding"], lit("/"), length(F.bin(finding["end"] - finding["start"]))
    )


def _p_value_level(finding: Column) -> Column:
    return floor(-_STEPS * log2(greatest(finding["p_value"], lit(2.0**-_HALVINGS))))


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 1 << 20):
        findings = [
            _scan_text(text) if text else []
            for text in iter_matching_texts(batch["text"], _PREFILTER_PATTERN)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "findings": pa.array(findings, pa.list_(_FINDING_TYPE)),
            }
        )


def _scan_text(text: str) -> list[_Finding]:
    findings = [
        _Finding(kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    matched_spans = {(finding.secret_start, finding.end) for finding in findings}
    for run in re.finditer(_ENCODED, text):
        scored = [*_score_token_randomness([run])]
        if not scored or scored[0].p_value < _SPLIT_THRESHOLD:
            scored = [
                *_score_token_randomness(
                    re.compile(_ALPHANUMERIC).finditer(text, *run.span())
                )
            ] or scored
        findings += [
            candidate
            for candidate in scored
            if (candidate.start, candidate.end) not in matched_spans
        ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _score_token_randomness(tokens: Iterable[re.Match]) -> Iterator[_Finding]:
    for token in tokens:
        if encoding := infer_encoding(token[0]):
            digest = blake2b(token[0].encode(), digest_size=8).digest()
            yield _Finding(
                RANDOM,
                *token.span(),
                token.start(),
                encoding,
                randomness_p_value(token[0], encoding),
                digest,
            )
