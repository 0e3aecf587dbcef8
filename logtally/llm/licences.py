"""Licence scanning with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a licence family or
``unknown``. Each predicted family is then confirmed against that family's templates. The fitted model is embedded
as a few array literals, so scanning is a single projection of built-in expressions with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    get,
    lit,
    log,
    lower,
    percentile,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logtally.functions.arrays import bind_once, nested_literal
from logtally.llm import licence_templates as known
from logtally.llm.corpus import create_literal_df, text_or_empty
from logtally.llm.licence_templates import RESERVED, UNKNOWN
from logtally.sources.scratch import stage

# A line break ends a paragraph unless it is a line wrap: preceded by a letter or comma, with no blank line after it.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<![\p{L},]\r?\n))"

_VARIANTS = 40
_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]
# Label smoothing rate for calibration. Without it, separable examples would push probabilities towards 0 and 1.
_LABEL_NOISE = 0.005


@dataclass(frozen=True)
class LicenceModel:
    """Fitted parameters of the licence classifier.

    ``weights[n-gram][family]`` is indexed by ``vocabulary`` and ``families``, where the first family is ``unknown``.
    Logits are divided by ``temperature``, and a family is only predicted above ``min_probability``.
    Each entry in ``templates`` holds a ``family``, a ``text`` and that text's n-grams (``grams``).
    """

    vocabulary: Sequence[str]
    families: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    templates: Sequence[dict]
    temperature: float = 1.0
    min_probability: float = 0.5


def train_licence_model(
    docs: DataFrame,
    sample_documents: int = 100,
    sample_paragraphs: int = 1_000,
    false_positive_rate: float = 0.01,
) -> LicenceModel:
    """Train the classifier on augmented templates and calibrate it on a 25% holdout set.

    The unknown class is trained on hard negatives and up to ``sample_paragraphs`` paragraphs sampled from
    ``sample_documents`` texts in ``docs``, excluding those similar to a template. ``docs`` may be empty. The
    probability threshold is set so that at most ``false_positive_rate`` of the held-out unknown examples pass it.
    """
    spark = docs.sparkSession
    template_df = create_literal_df(
        spark, _template_texts(), "family string, text string, frames array<string>"
    )
    templates = template_df.filter(col("family") != UNKNOWN).select(
        "family", "text", _candidate_ngrams(_tokenize("text"))
    )
    templates = [
        row.asDict() for row in templates.toDF("family", "text", "grams").collect()
    ]
    base_examples = template_df.select(
        "family",
        "text",
        explode("frames").alias("frame"),
        size("frames").alias("frames"),
    )
    base_examples = base_examples.withColumn(
        "words", _tokenize(F.replace("frame", lit("{}"), "text"))
    )
    vocabulary = sorted(
        {
            ngram
            for (ngrams,) in base_examples.select(
                _candidate_ngrams(col("words"))
            ).collect()
            for ngram in ngrams
        }
    )
    families = [UNKNOWN, *sorted({template["family"] for template in templates})]

    negative_examples = _sample_negative_paragraphs(
        docs, templates, sample_documents, sample_paragraphs
    )
    examples = stage(
        _augment_with_word_dropout(base_examples)
        .union(negative_examples)
        .select(
            (
                array_position(nested_literal(families, "array<string>"), col("family"))
                - 1
            )
            .cast("int")
            .alias("label"),
            _vocabulary_ngrams(col("words"), vocabulary).alias("grams"),
            (pmod("seed", lit(4)) == 0).alias("is_held_out"),
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    # The sample is small, so use a single sorted partition to make floating-point sums reproducible across clusters.
    train_df = (
        examples.filter(~col("is_held_out"))
        .coalesce(1)
        .sortWithinPartitions("label", "grams")
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40, tol=1e-4
    )
    lr_model = estimator.fit(vectorizer.transform(train_df))
    weights = lr_model.coefficientMatrix.toArray().T
    intercepts = lr_model.interceptVector.toArray()
    model = LicenceModel(
        vocabulary,
        families,
        weights.round(2).tolist(),
        intercepts.round(2).tolist(),
        templates,
    )
    return _calibrate_model(
        model, examples.filter("is_held_out").coalesce(1), false_positive_rate
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.7
) -> DataFrame:
    """Detect the licence in each document's full ``text``, adding or replacing the following columns.

    - ``notices``: one entry per paragraph with a prediction, holding the 0-based ``paragraph`` index, the ``family``,
      its ``probability``, the family's closest ``template`` and their ``similarity`` (the fraction of the template's
      n-grams found in the paragraph). A notice is ``confirmed`` if its similarity is at least ``min_similarity``.
    - ``licence``, ``probability``, ``similarity``: taken from the most probable confirmed notice, or the earliest on
      a tie. Licence grants take precedence over all-rights-reserved notices. If no notice is confirmed, the values
      are ``unknown``, null and null.

    Rows are scanned independently, including duplicates. Null or empty text produces no notices.
    """

    def classify_paragraph(paragraph: Column, paragraph_idx: Column) -> Column:
        def predict_notice(ngrams: Column) -> Column:
            # Skip paragraphs with no features, since the model has no evidence to score.
            prediction = when(
                size(ngrams) > 0,
                _best_family(_softmax(_logits(ngrams, model), model.temperature)),
            )
            return bind_once(
                prediction,
                lambda pred: when(
                    pred["probability"] > model.min_probability,
                    build_notice(ngrams, pred),
                ),
            )

        def build_notice(ngrams: Column, prediction: Column) -> Column:
            family = nested_literal(model.families, "array<string>")[
                prediction["label"]
            ]
            family_templates = F.filter(
                _template_array(model.templates),
                lambda template: template["family"] == family,
            )
            return bind_once(
                _closest_template(ngrams, family_templates),
                lambda best_match: struct(
                    paragraph_idx.alias("paragraph"),
                    family.alias("family"),
                    prediction["probability"].alias("probability"),
                    best_match["text"].alias("template"),
                    best_match["similarity"].alias("similarity"),
                    (best_match["similarity"] >= min_similarity).alias("confirmed"),
                ),
            )

        return bind_once(
            _vocabulary_ngrams(_tokenize(paragraph), model.vocabulary), predict_notice
        )

    def build_sort_key(notice: Column) -> Column:
        priority = (
            notice["family"] != RESERVED,
            notice["probability"],
            -notice["paragraph"],
        )
        return when(notice["confirmed"], struct(*priority, notice.alias("notice")))

    notices = array_compact(
        transform(split(text_or_empty(), PARAGRAPH_BREAK), classify_paragraph)
    )
    best_notice = array_max(transform("notices", build_sort_key))["notice"]
    # Wrap the expression in a generator (explode) so it is evaluated once, however often it is referenced downstream.
    return docs.withColumn("notices", explode(array(notices))).withColumns(
        {
            "licence": coalesce(best_notice["family"], lit(UNKNOWN)),
            "probability": best_notice["probability"],
            "similarity": best_notice["similarity"],
        }
    )


def _template_texts() -> list[tuple[str, str, Sequence[str]]]:
    """Return ``(family, text, frames)`` tuples, where ``frames`` are format strings that add context to the text."""
    names = [
        (family, name) for family, aliases in known.NAMES.items() for name in aliases
    ]
    names += [(UNKNOWN, name) for name in known.OTHER_LICENCES]
    notices = [
        (family, f"SPDX-License-Identifier: {spdx_id}")
        for family, spdx_id in known.IDENTIFIERS.items()
    ]
    notices += [
        *known.NOTICES,
        *((UNKNOWN, sentence) for sentence in known.HARD_NEGATIVES),
    ]
    return [(*name, known.NAME_FRAMES) for name in names] + [
        (*notice, known.NOTICE_FRAMES) for notice in notices
    ]


def _augment_with_word_dropout(examples: DataFrame) -> DataFrame:
    """Generate variants with up to 20% word dropout. Short names and notices only lose surrounding context words."""
    variants = examples.withColumn(
        "variant", explode(sequence(lit(1), ceil(_VARIANTS / col("frames"))))
    )
    variants = variants.withColumns(
        {"seed": xxhash64("text", "frame", "variant"), "core": _tokenize("text")}
    )

    def should_keep_word(word: Column, position: Column) -> Column:
        is_protected = (size("core") < 10) & array_contains("core", word)
        return is_protected | (
            pmod(xxhash64("seed", position), lit(10)) >= col("variant") % 3
        )

    return variants.select(
        "family", F.filter("words", should_keep_word).alias("words"), "seed"
    )


def _sample_negative_paragraphs(
    docs: DataFrame, templates: Sequence[dict], max_documents: int, max_paragraphs: int
) -> DataFrame:
    texts = (
        docs.select("text")
        .filter(col("text") != "")
        .orderBy(xxhash64("text"))
        .limit(max_documents)
    )
    sample = texts.select(explode(split("text", PARAGRAPH_BREAK)).alias("text"))
    sample = stage(
        sample.withColumn("seed", xxhash64("text"))
        .orderBy("seed")
        .limit(max_paragraphs)
    )
    best_match = bind_once(
        _candidate_ngrams(_tokenize("text")),
        lambda ngrams: _closest_template(ngrams, _template_array(templates)),
    )
    return sample.filter(best_match["similarity"] < 0.5).select(
        lit(UNKNOWN), _tokenize("text"), "seed"
    )


def _calibrate_model(
    model: LicenceModel, holdout_df: DataFrame, false_positive_rate: float
) -> LicenceModel:
    """Select the temperature with the lowest log loss, then set the threshold to meet ``false_positive_rate``."""
    scored_df = stage(
        holdout_df.select("label", _logits(col("grams"), model).alias("logits"))
    ).coalesce(1)

    def smoothed_log_loss(probabilities: Column) -> Column:
        uniform_loss = aggregate(
            probabilities, lit(0.0), lambda acc, p: acc - log(p)
        ) / size(probabilities)
        return _LABEL_NOISE * uniform_loss - (1 - _LABEL_NOISE) * log(
            probabilities[col("label")]
        )

    grid_df = scored_df.withColumn(
        "temperature", explode(nested_literal(_TEMPERATURES, "array<double>"))
    )
    loss = avg(
        bind_once(_softmax(col("logits"), col("temperature")), smoothed_log_loss)
    )
    temperature, _ = min(
        grid_df.groupBy("temperature").agg(loss).collect(), key=lambda row: row[1]
    )
    top_probability = _best_family(_softmax(col("logits"), temperature))["probability"]
    (threshold,) = (
        scored_df.filter(col("label") == 0)
        .agg(percentile(top_probability, 1 - false_positive_rate))
        .first()
    )
    return replace(model, temperature=temperature, min_probability=max(threshold, 0.5))


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}0-9]+"), 0
    )


def _extract_ngrams(words: Column, keyword_mask: Column) -> Column:
    """Return the distinct unigrams and bigrams that contain at least one word flagged in ``keyword_mask``."""

    def build_ngrams_at(is_keyword: Column, i: Column) -> Column:
        prefix = concat(get(words, i - 1), lit(" "))
        suffix = concat(lit(" "), get(words, i + 1))
        return when(
            is_keyword,
            array(words[i], concat(prefix, words[i]), concat(words[i], suffix)),
        )

    return array_distinct(
        array_compact(flatten(array_compact(transform(keyword_mask, build_ngrams_at))))
    )


def _candidate_ngrams(words: Column) -> Column:
    def is_keyword(word: Column) -> Column:
        return ~word.isin(known.FUNCTION_WORDS) & ~word.rlike("^(.|[0-9]+)$")

    return bind_once(
        words, lambda tokens: _extract_ngrams(tokens, transform(tokens, is_keyword))
    )


def _vocabulary_ngrams(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a paragraph's in-vocabulary n-grams. Bigrams are only built around vocabulary words, which are rare."""
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    ngrams = bind_once(
        words,
        lambda tokens: _extract_ngrams(
            tokens, transform(tokens, lambda word: word.isin(unigrams))
        ),
    )
    return F.filter(ngrams, lambda ngram: ngram.isin(list(vocabulary)))


def _logits(ngrams: Column, model: LicenceModel) -> Column:
    weights = nested_literal(
        dict(zip(model.vocabulary, model.weights)), "map<string, array<double>>"
    )
    intercepts = nested_literal(model.intercepts, "array<double>")
    return aggregate(
        ngrams,
        intercepts,
        lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
    )


def _softmax(logits: Column, temperature: Column | float) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total,
            lambda denominator: transform(
                exp_logits, lambda value: value / denominator
            ),
        )

    exp_logits = bind_once(
        logits,
        lambda values: transform(
            values, lambda z: exp((z - array_max(values)) / temperature)
        ),
    )
    return bind_once(exp_logits, normalize)


def _best_family(probabilities: Column) -> Column:
    """Return the ``probability`` and ``label`` of the most probable class, excluding ``unknown``."""
    candidates = transform(
        probabilities,
        lambda p, i: when(i > 0, struct(p.alias("probability"), i.alias("label"))),
    )
    return array_max(candidates)


def _template_array(templates: Sequence[dict]) -> Column:
    return nested_literal(
        templates, "array<struct<family: string, text: string, grams: array<string>>>"
    )


def _closest_template(ngrams: Column, templates: Column) -> Column:
    def score_template(template: Column) -> Column:
        similarity = size(array_intersect(template["grams"], ngrams)) / size(
            template["grams"]
        )
        return struct(
            similarity.alias("similarity"),
            size(template["grams"]),
            template["text"].alias("text"),
        )

    return array_max(transform(templates, score_template))
