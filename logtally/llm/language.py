"""Hierarchical language identification: predict the family, then the language within that family.

Families are learned from the labelled texts, so labels can be arbitrary strings. The model is trained on a bounded
sample. Prediction processes the full text of each document in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from logtally.llm.batches import rebatch_by_text_size, iter_matching_texts
from logtally.llm.corpus import select_sanitized_texts
from logtally.llm.language_machines import (
    FEATURES,
    LanguageModel,
    build_letter_mask,
    extract_ngram_features,
)
from logtally.operators.ranking import top_per_group
from logtally.sources.scratch import stage

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("family", pa.string())]
)
_NO_PREDICTION = (UNDETERMINED, 0.0, None)


def train_language_model(
    labelled_docs: DataFrame,
    examples_per_language: int = 1_000,
    max_examples: int = 10_000,
) -> LanguageModel:
    """Train a model on distinct ``text`` and ``lang`` pairs, ignoring rows with a null label or no letters.

    Samples the ``examples_per_language`` texts with the lowest hashes for each label. That limit is reduced to stay
    within ``max_examples``, but never below one. Only feature vectors (8 KB each) are collected to the driver.
    """
    labelled_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    labelled_docs = labelled_docs.select(
        "lang", xxhash64("text").alias("digest"), make_valid_utf8("text").alias("text")
    )
    digests = stage(labelled_docs.select("lang", "digest").distinct())
    language_counts = stage(digests.groupBy("lang").count())
    per_language_limit = max(
        min(examples_per_language, max_examples // max(language_counts.count(), 1)), 1
    )
    # Hashes are uniformly distributed, so they give an estimate of each text's rank. Pre-filtering on it leaves
    # only a few rows to sort, even for the largest language.
    estimated_rank = (col("digest") / 2.0**64 + 0.5) * col("count")
    candidates = (
        digests.join(broadcast(language_counts), "lang")
        .filter(estimated_rank <= 2 * per_language_limit + 50)
        .drop("count")
    )
    sampled_keys = top_per_group(
        candidates, ["lang"], ["digest"], per_language_limit, "place"
    )
    sample = labelled_docs.join(
        broadcast(sampled_keys), ["lang", "digest"], "left_semi"
    ).distinct()

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            vectors = [
                extract_ngram_features(text, letter_mask).astype(np.float16).tobytes()
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("profile", pa.array(vectors))

    letter_mask = build_letter_mask()
    features_by_language: dict[str, bytearray] = {}
    examples = sample.mapInArrow(
        featurize_batches, "lang string, digest bigint, profile binary"
    )
    for language, _, feature_bytes in sorted(examples.collect()):
        features_by_language.setdefault(language, bytearray()).extend(feature_bytes)
    return LanguageModel.fit(
        {
            lang: np.frombuffer(buffer, np.float16).reshape(-1, FEATURES)
            for lang, buffer in features_by_language.items()
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``family`` for every row, including duplicates.

    Predictions depend only on ``text``, and exact ties are broken by label order. If the text is null or has no
    letters, or the model had no training data, the language is ``und`` with a score of 0 and a null family.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((model, build_letter_mask()))
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model, letter_mask = cloudpickle.loads(model_broadcast.value)
        for batch in rebatch_by_text_size(batches):
            results = [
                (
                    local_model.predict(extract_ngram_features(text, letter_mask))
                    if text and local_model.families
                    else _NO_PREDICTION
                )
                for text in iter_matching_texts(batch["text"], _LETTER)
            ]
            predictions = pa.RecordBatch.from_struct_array(
                pa.array(results, _PREDICTION)
            )
            yield predictions.add_column(0, "doc_id", batch["doc_id"])

    return select_sanitized_texts(docs).mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double, family string"
    )
