"""Character n-gram features and a two-level linear SVM classifier for language identification."""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, sqrt

import numpy as np

FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_SIZE = 3

_SPACE = np.uint32(32)
# Sigmoid slope that maps a margin of 1 (the training target) to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4


def build_letter_mask() -> np.ndarray:
    """Return a mask of the letters and marks below U+20000. The last entry covers all higher code points."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(0x20000)
        ]
        + [True]
    )


def extract_ngram_features(text: str, letter_mask: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative frequencies of the text's hashed character 1- to 3-grams.

    The text is lowercased and each run of non-letters is collapsed to a single space. The result is a unit vector
    regardless of text length.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = letter_mask.take(code_points, mode="clip")
    code_points = np.where(is_letter, code_points, _SPACE)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    counts = np.zeros(FEATURES, np.float32)
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_SIZE):
        ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            ngram_hashes >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES
        )
    return np.sqrt(counts / counts.sum())


def fit_svm(
    examples: np.ndarray, labels: np.ndarray, cost: float = 4.0, tolerance: float = 0.05
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to +1/-1 labels and return the weights, with the bias last.

    Uses coordinate descent on the dual (Hsieh et al., 2008), which is strongly convex, so convergence is linear.
    """
    signed_examples = np.column_stack([examples, np.ones(len(examples))]).astype(
        np.float32
    ) * labels[:, None].astype(np.float32)
    regularization = 1 / (2 * cost)
    hessian_diag = (
        np.einsum("ij,ij->i", signed_examples, signed_examples) + regularization
    )
    weights = np.zeros(signed_examples.shape[1], np.float32)
    duals = np.zeros(len(signed_examples))
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for i in rng.permutation(len(signed_examples)):
            step = float(
                max(
                    -(signed_examples[i] @ weights - 1 + regularization * duals[i])
                    / hessian_diag[i],
                    -duals[i],
                )
            )
            if step:
                duals[i] += step
                weights += step * signed_examples[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one classifier with an SVM per pair of 0-indexed classes. A positive margin favours the first class."""

    classes: int
    machines: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[np.ndarray]) -> "OneVersusOne":
        svm_weights = [
            fit_svm(
                np.vstack([positives, negatives]),
                np.repeat([1, -1], [len(positives), len(negatives)]),
            )
            for positives, negatives in combinations(examples, 2)
        ]
        return cls(
            len(examples), np.array(svm_weights, np.float32).reshape(-1, FEATURES + 1)
        )

    def decide(self, features: np.ndarray) -> tuple[int, float]:
        """Return the class with the most votes and a confidence based on its smallest pairwise margin.

        Ties are broken by total margin.
        """
        if self.classes == 1:
            return 0, 1.0
        margins = np.zeros((self.classes, self.classes))
        margins[~np.tri(self.classes, dtype=bool)] = (
            self.machines[:, :-1] @ features + self.machines[:, -1]
        )
        margins = margins - margins.T
        best_class = int(
            np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        )
        margins[best_class, best_class] = np.inf
        return best_class, float(
            1 / (1 + np.exp(-_CONFIDENCE_SLOPE * margins[best_class].min()))
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical classifier: ``between`` selects one of ``families``, and ``within`` has a classifier per family."""

    families: Sequence[Sequence[str]]
    between: OneVersusOne
    within: Sequence[OneVersusOne]

    @classmethod
    def fit(cls, examples: Mapping[str, np.ndarray]) -> "LanguageModel":
        families = group_into_families(examples)
        examples_by_family = [
            [examples[language] for language in family] for family in families
        ]
        family_classifier = OneVersusOne.fit(
            [np.vstack(family_examples) for family_examples in examples_by_family]
        )
        return cls(
            families,
            family_classifier,
            [
                OneVersusOne.fit(family_examples)
                for family_examples in examples_by_family
            ],
        )

    def predict(self, features: np.ndarray) -> tuple[str, float, str]:
        """Return the language, the product of both levels' confidences, and the family's languages joined by ``+``."""
        family_idx, family_confidence = self.between.decide(features)
        language_idx, language_confidence = self.within[family_idx].decide(features)
        return (
            self.families[family_idx][language_idx],
            family_confidence * language_confidence,
            "+".join(self.families[family_idx]),
        )


def group_into_families(examples: Mapping[str, np.ndarray]) -> list[list[str]]:
    """Cluster ``n`` languages into ``ceil(sqrt(n))`` families by average linkage on centroid cosine similarity.

    This leaves both levels with roughly as many SVMs as there are languages, instead of one per language pair.
    """
    languages = sorted(examples)
    centroids = [
        examples[language].mean(axis=0, dtype=np.float64) for language in languages
    ]
    centroids = np.array(
        [centroid / np.linalg.norm(centroid) for centroid in centroids]
    ).reshape(-1, FEATURES)
    similarity_sums = centroids @ centroids.T
    families = [[idx] for idx in range(len(languages))]
    while len(families) > ceil(sqrt(len(languages))):
        sizes = [len(family) for family in families]
        mean_similarity = np.where(
            np.tri(len(families), dtype=bool),
            -np.inf,
            similarity_sums / np.outer(sizes, sizes),
        )
        i, j = np.unravel_index(mean_similarity.argmax(), mean_similarity.shape)
        similarity_sums[i] += similarity_sums[j]
        similarity_sums[:, i] += similarity_sums[:, j]
        similarity_sums = np.delete(np.delete(similarity_sums, j, axis=0), j, axis=1)
        families[i].extend(families.pop(j))
    return [[languages[idx] for idx in sorted(family)] for family in families]
