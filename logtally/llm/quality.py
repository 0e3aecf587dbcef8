"""Quality filters that check whether a text's character and word distributions resemble natural-language prose.

Each text yields two histograms, of character classes and of common words. Both are compared with per-language
reference profiles by Jensen-Shannon distance. Evaluation is one projection of built-in expressions, with no shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    hypot,
    inline,
    length,
    lit,
    log2,
    median,
    percentile,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from logtally.functions.arrays import bind_once, nested_literal
from logtally.llm.corpus import create_literal_df, text_or_empty
from logtally.operators.joins import apply_bloom_filter
from logtally.operators.ranking import top_per_group
from logtally.sources.scratch import stage

WORD = r"[^\x20\x09-\x0D]+"

# A character belongs to the first class that matches. Whitespace and unmatched characters form two more classes.
CHARACTER_CLASSES = {
    "small": r"\p{Ll}+",
    "capital": r"\p{Lu}+",
    "uncased": r"[\p{L}\p{M}]+",
    "symbol": r"[#*$%&|<>]+",
    "punctuation": r"\p{P}+",
    "digit": r"\p{N}+",
}
CLASS_NAMES = ("space", *CHARACTER_CLASSES, "other")

_PLAIN_WORD = r"^[\p{Ll}\p{Lo}\p{M}]+$"


@dataclass(frozen=True)
class ReferenceProfile:
    """Relative frequencies of character classes (``CLASS_NAMES``) and common words in one language's prose.

    A profile that is not ``general`` would let texts without common words pass, so it applies only to its own label.
    """

    language: str | None
    characters: Sequence[float]
    words: Mapping[str, float]
    general: bool = True


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to be kept.

    A histogram with fewer than ``min_characters`` or ``min_words`` samples is too noisy to compute a distance.
    Otherwise, the sampling noise expected at the text's length is subtracted from each squared distance. The
    square root of their sum must not exceed ``max_distance``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 200
    max_distance: float = 0.3


@dataclass(frozen=True)
class ReferenceFitConfig:
    """Settings for fitting reference profiles of up to ``common_words`` words from texts of ``min_words`` or more.

    A language with fewer than ``min_documents`` gets no profile of its own. Every task holds all profiles, so
    the cost per text grows with the number of languages.

    A word set *covers* a label if it makes up at least ``min_coverage`` of the words in 75% of the label's texts.
    """

    common_words: int = 16
    min_words: int = 50
    min_documents: int = 5
    min_coverage: float = 0.1


def fit_references(
    docs: DataFrame, fit_config: ReferenceFitConfig = ReferenceFitConfig()
) -> list[ReferenceProfile]:
    """Fit a reference profile per ``lang``. Empty input yields no profiles.

    Fitting tolerates a noisy corpus: character frequencies are medians over documents, common words are lowercase
    words found in most of a language's documents, and duplicate texts count once, under the label of the lowest id.

    A label covered by its own common words gets a general profile; the null label does only if no other label does.
    Any other label covered by the general profiles' words is treated as a mix of those languages and gets no profile.
    Each remaining label gets a profile that applies to its own texts.
    """
    texts = _with_digest(docs)
    texts = _deduplicate_by_digest(texts, _find_duplicate_digests(texts))
    common_words = _find_common_words(texts, fit_config)
    histograms = bind_once(
        _split_words("text"),
        lambda words: struct(
            *_histograms(words, _build_vocabulary(common_words.values()))
        ),
    )
    return _build_references(
        texts.withColumn("measured", explode(array(histograms))),
        common_words,
        fit_config,
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a pass/fail flag for each full ``text``, replacing columns of the same names.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and the characters in them.
    - ``n_symbols``: characters in the ``symbol`` class.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any word trigram that occurs more than once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``reference_lang``, ``character_distance``, ``word_distance``: the nearest profile (the first on a tie) and
      the distances to it, from 0 to 1. Language labels may be wrong, so general profiles are always considered,
      along with the label's own profile. If there are neither, all profiles are considered. A distance is null,
      and treated as 0, if the text is too short or there are no profiles.
    - ``kept``: the text passes both the base rules and the distance threshold.

    Each row is evaluated independently, including duplicates. A null or empty text has no words and fails.
    """
    vocabulary = _build_vocabulary(reference.words for reference in references)
    fields = bind_once(
        _compute_metrics(vocabulary),
        lambda metrics: _quality_verdict(
            metrics, vocabulary, _language_label(docs), references, thresholds
        ),
    )
    verdict = inline(array(fields))
    # The generator stops Spark from recomputing the verdict when a downstream filter uses it.
    verdict_columns = docs.select(verdict).columns
    return docs.drop(*verdict_columns).select("*", verdict)


def evaluate_corpus_quality(
    docs: DataFrame,
    fit_config: ReferenceFitConfig = ReferenceFitConfig(),
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`evaluate_quality` columns, using profiles fitted on the same corpus.

    Metrics are computed once and reused for both fitting and evaluation.
    """
    texts = _with_digest(docs)
    duplicate_digests = _find_duplicate_digests(texts)
    common_words = _find_common_words(
        _deduplicate_by_digest(texts, duplicate_digests), fit_config
    )
    metrics_df = stage(
        texts.withColumn(
            "measured", _compute_metrics(_build_vocabulary(common_words.values()))
        ).drop("text")
    )
    references = _build_references(
        _deduplicate_by_digest(metrics_df, duplicate_digests), common_words, fit_config
    )
    verdict = _quality_verdict(
        col("measured"),
        _build_vocabulary(common_words.values()),
        col("lang"),
        references,
        thresholds,
    )
    return metrics_df.select("doc_id", inline(array(verdict)))


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    texts = docs.select(
        struct("*").alias("row"), "text", _language_label(docs).alias("lang")
    )
    return (
        evaluate_quality(texts, references, thresholds).filter("kept").select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _language_label(docs: DataFrame) -> Column:
    return col("lang") if "lang" in docs.columns else lit(None)


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "lang",
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("digest"),
    )


def _find_duplicate_digests(texts: DataFrame) -> DataFrame:
    return stage(
        texts.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )


def _deduplicate_by_digest(df: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Keep the first row per ``digest``. Only rows that may be in ``duplicate_digests`` are shuffled."""
    order = [asc_nulls_last("doc_id"), asc_nulls_last("lang")]
    first_rows = top_per_group(
        apply_bloom_filter(df, duplicate_digests, "digest"),
        ["digest"],
        order,
        1,
        "place",
    ).drop("place")
    return apply_bloom_filter(df, duplicate_digests, "digest", "left_anti").unionByName(
        first_rows
    )


def _find_common_words(
    texts: DataFrame, fit_config: ReferenceFitConfig
) -> dict[str | None, set[str]]:
    """Return each language's top lowercase or uncased words by document frequency, which must exceed 50%."""

    def distinct_words(words: Column) -> Column:
        # Append an empty-string sentinel to every document so that its frequency gives the document count.
        return when(
            size(words) >= fit_config.min_words, array_append(array_distinct(words), "")
        )

    doc_words = texts.select(
        "lang", explode(bind_once(_split_words("text"), distinct_words)).alias("word")
    )
    doc_freqs = stage(
        doc_words.groupBy("lang", "word")
        .count()
        .filter(2 * col("count") > fit_config.min_documents)
    )
    doc_counts = doc_freqs.filter(
        (col("word") == "") & (col("count") >= fit_config.min_documents)
    ).drop("word")
    languages = doc_counts.toDF("language", "documents")
    frequent_words = (
        doc_freqs.filter((col("word") == "") | col("word").rlike(_PLAIN_WORD))
        .join(broadcast(languages), col("lang").eqNullSafe(col("language")))
        .filter(2 * col("count") > col("documents"))
    )
    common_words = {}
    for row in top_per_group(
        frequent_words,
        ["lang"],
        [desc("count"), "word"],
        fit_config.common_words + 1,
        "place",
    ).collect():
        common_words.setdefault(row.lang, set()).update({row.word} - {""})
    return common_words


def _build_references(
    texts: DataFrame,
    common_words: Mapping[str | None, set[str]],
    fit_config: ReferenceFitConfig,
) -> list[ReferenceProfile]:
    metrics = col("measured")
    lang = col("lang")
    word_index = _build_word_index(_build_vocabulary(common_words.values()))
    label_rows = (
        (language, [word_index[word] for word in sorted(words)])
        for language, words in common_words.items()
    )
    labels = broadcast(
        create_literal_df(
            texts.sparkSession, label_rows, "language string, places array<int>"
        )
    )
    eligible_texts = texts.filter(metrics["words"] >= max(fit_config.min_words, 1))

    # Rounding limits an exact median or quartile to at most 10,001 distinct values.
    def is_covered_by(word_indices: Column) -> Column:
        return (
            percentile(
                F.round(_array_sum(_word_shares(metrics, word_indices)), 4), 0.25
            )
            >= fit_config.min_coverage
        )

    medians = [
        median(F.round(metrics["classes"][i] / metrics["characters"], 4))
        for i in range(len(CLASS_NAMES))
    ]
    counts = (
        get(metrics["common"], get("places", i)) for i in range(fit_config.common_words)
    )
    means = [F.round(avg(count / metrics["words"]), 6) for count in counts]
    by_label = eligible_texts.join(labels, lang.eqNullSafe(col("language"))).groupBy(
        "lang"
    )
    profiles = by_label.agg(
        array(*medians), array(*means), is_covered_by(col("places"))
    ).collect()

    covered_labels = {language for language, *_, is_covered in profiles if is_covered}
    general_labels, mixed_labels = covered_labels - {None} or covered_labels, set()
    if general_labels and (other_labels := common_words.keys() - general_labels):
        general_indices = nested_literal(
            [
                word_index[word]
                for word in _build_vocabulary(
                    common_words[language] for language in general_labels
                )
            ],
            "array<int>",
        )
        other_texts = eligible_texts.filter(
            lang.isin([*other_labels]) | (lang.isNull() & lit(None in other_labels))
        )
        mixed_labels = {
            language
            for language, is_mixed in other_texts.groupBy("lang")
            .agg(is_covered_by(general_indices))
            .collect()
            if is_mixed
        }

    def build_profile(
        language: str | None, char_freqs: list[float], word_freqs: list[float]
    ) -> ReferenceProfile:
        freq_by_word = dict(zip(sorted(common_words[language]), word_freqs))
        return ReferenceProfile(
            language,
            [freq / sum(char_freqs) for freq in char_freqs],
            freq_by_word,
            language in general_labels,
        )

    references = (
        build_profile(*row[:3]) for row in profiles if row.lang not in mixed_labels
    )
    return sorted(references, key=lambda reference: reference.language or "")


def _split_words(text: Column | str) -> Column:
    """Return the matches of ``WORD``. Splitting on one literal character is much cheaper than matching each word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _char_class_counts(text: Column | str, words: Column | str) -> Column:
    """Count characters per class. Classes are stripped in turn, so later patterns scan very little text."""

    def remaining_lengths(remainder: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(length(remainder), lit(0))
        first, *rest = patterns
        return bind_once(
            remainder,
            lambda s: concat(
                array(length(s)), remaining_lengths(regexp_replace(s, first, ""), rest)
            ),
        )

    lengths = concat(
        array(length(text)),
        remaining_lengths(concat_ws("", words), [*CHARACTER_CLASSES.values()]),
    )
    return bind_once(
        lengths,
        lambda remaining: array(
            *(
                remaining[i] - remaining[j]
                for i, j in pairwise(range(len(CLASS_NAMES) + 1))
            )
        ),
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return bind_once(sort_array(items), keep_duplicates)


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Hashes find the few candidates, and their text rules out collisions."""

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(start)).cast("bigint"), 32) + start

    def resolve_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    candidates = _items_with_duplicate_keys(
        transform(F.slice(words, 3, size(words)), pack_hash_and_start),
        lambda entry: shiftright(entry, 32),
    )
    repeats = _items_with_duplicate_keys(
        transform(candidates, resolve_trigram), lambda entry: entry["words"]
    )
    word_positions = flatten(
        transform(repeats["start"], lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(word_positions))


def _build_vocabulary(word_lists: Iterable[Iterable[str]]) -> list[str]:
    return sorted(set().union(*word_lists))


def _build_word_index(vocabulary: list[str]) -> dict[str, int]:
    return {word: index for index, word in enumerate(vocabulary)}


def _word_shares(metrics: Column, word_indices: Column) -> Column:
    return transform(
        word_indices, lambda index: metrics["common"][index] / metrics["words"]
    )


def _common_word_counts(words: Column, vocabulary: list[str]) -> Column:
    """Count the occurrences of each word in the sorted ``vocabulary``.

    Counts come from run lengths after sorting. Each vocabulary word is added once so that absent words have a run.
    """

    def run_lengths(sorted_words: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_words,
                lambda word, i: when(~word.eqNullSafe(get(sorted_words, i + 1)), i),
            )
        )
        return bind_once(
            run_ends,
            lambda e: transform(
                e, lambda end, i: end - coalesce(get(e, i - 1), lit(-1)) - 1
            ),
        )

    matched_words = F.filter(words, lambda word: word.isin(vocabulary))
    return bind_once(
        sort_array(concat(matched_words, nested_literal(vocabulary, "array<string>"))),
        run_lengths,
    )


def _histograms(words: Column, vocabulary: list[str]) -> list[Column]:
    return [
        size(words).cast("bigint").alias("words"),
        length(text_or_empty()).cast("bigint").alias("characters"),
        _char_class_counts(text_or_empty(), words)
        .cast("array<bigint>")
        .alias("classes"),
        _common_word_counts(words, vocabulary).alias("common"),
    ]


def _compute_metrics(vocabulary: list[str]) -> Column:
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)
    )
    dup_lines = bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    return bind_once(
        _split_words(text_or_empty()),
        lambda words: struct(
            *_histograms(words, vocabulary),
            dup_lines.cast("bigint").alias("dup_lines"),
            _repeated_words(words).cast("bigint").alias("repeat_words"),
        ),
    )


def _nearest_reference(
    metrics: Column,
    vocabulary: list[str],
    label: Column,
    references: Sequence[ReferenceProfile],
) -> Column:
    word_index = _build_word_index(vocabulary)
    reference_rows = [
        {
            "language": reference.language,
            "general": reference.general,
            "characters": list(reference.characters),
            "places": [word_index[word] for word in reference.words],
            "words": [*reference.words.values(), 1 - sum(reference.words.values())],
        }
        for reference in references
    ]
    fields = "language: string, general: boolean, characters: array<double>, places: array<int>, words: array<double>"

    def score_reference(reference: Column, index: Column) -> Column:
        char_freqs = transform(
            metrics["classes"], lambda count: count / metrics["characters"]
        )
        common_word_freqs = _word_shares(metrics, reference["places"])
        word_freqs = bind_once(
            common_word_freqs, lambda freqs: concat(freqs, array(1 - _array_sum(freqs)))
        )
        distances = array(
            jensen_shannon_distance(char_freqs, reference["characters"]),
            jensen_shannon_distance(word_freqs, reference["words"]),
        )
        is_fallback = ~reference["general"] & ~reference["language"].eqNullSafe(label)
        return bind_once(
            distances,
            lambda d: struct(
                is_fallback,
                hypot(d[0], d[1]),
                index,
                d.alias("distances"),
                reference.alias("reference"),
            ),
        )

    comparisons = transform(
        nested_literal(reference_rows, f"array<struct<{fields}>>"), score_reference
    )
    return when(metrics["words"] > 0, array_min(comparisons))


def _quality_verdict(
    metrics: Column,
    vocabulary: list[str],
    label: Column,
    references: Sequence[ReferenceProfile],
    thresholds: QualityThresholds,
) -> Column:
    num_words = metrics["words"]
    num_chars = metrics["characters"]
    class_counts = metrics["classes"]
    base_failed = (num_words < thresholds.min_words) | (
        100 * metrics["repeat_words"] > thresholds.max_repeat_percent * num_words
    )

    def bias_corrected_divergence(
        distance: Column, bins: Column, sample_size: Column
    ) -> Column:
        sampling_bias = try_divide(size(bins) - 1, 8 * log(2) * sample_size)
        return greatest(distance * distance - sampling_bias, lit(0.0))

    def build_verdict(nearest: Column) -> Column:
        reference = nearest["reference"]
        character_distance = when(
            num_chars >= thresholds.min_characters, nearest["distances"][0]
        )
        word_distance = when(num_words >= thresholds.min_words, nearest["distances"][1])
        divergence = bias_corrected_divergence(
            character_distance, class_counts, num_chars
        )
        divergence += bias_corrected_divergence(
            word_distance, reference["words"], num_words
        )
        return struct(
            num_words.alias("n_words"),
            (num_chars - class_counts[CLASS_NAMES.index("space")]).alias("word_chars"),
            class_counts[CLASS_NAMES.index("symbol")].alias("n_symbols"),
            metrics["dup_lines"].alias("n_dup_lines"),
            metrics["repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (divergence <= thresholds.max_distance**2)).alias("kept"),
            reference["language"].alias("reference_lang"),
            character_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
        )

    return bind_once(
        _nearest_reference(metrics, vocabulary, label, references), build_verdict
    )
