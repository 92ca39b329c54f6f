"""Document quality scoring with regularised quadratic discriminant analysis.

Each text is reduced to a few features, transformed to be approximately normal. Good and bad texts are each modelled
by a Gaussian whose covariance is shrunk towards the pooled covariance and a scaled identity. The difference of the
two log-densities, including the class priors, is the log-odds that a text is good. Scoring needs no shuffle.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.arrays import GOLDEN_RATIO, flat, to_list_array, logistic
from rainledger.llm.samples import sample_labelled_texts, take_smallest_hashes
from rainledger.llm.texts import Characters, Words, code_points_of, map_texts

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "lines",
    "echoed_words",
    "repeated_words",
    "repeated_trigrams",
)

# Later character classes take precedence, and unmatched characters count as symbols.
_CHARACTER_CLASSES = {
    "symbols": None,
    "spaces": r"\s",
    "breaks": r"\n",
    "small_letters": r"[\p{L}\p{M}]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "punctuation": r"""[.,;:?'"()\-‘’“”«»–—¿、。，？]""",
    "exclamations": r"[!¡！]",
}
# Ratios are smoothed as if every text had this many extra plain words, so short texts cannot get extreme values.
_PRIOR_WORDS, _PRIOR_WORD_LENGTH = 10, 5


def text_statistics(texts: list[str]) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with a log transform on sizes and an arcsine square root on ratios."""
    characters = Characters(texts)
    words = Words(characters, r"\S")
    class_ids = _build_character_class_table().take(characters.codes)
    counts = {
        name: characters.count(class_ids == class_id)
        for class_id, name in enumerate(_CHARACTER_CLASSES)
    }
    n_words = np.diff(words.offsets) + _PRIOR_WORDS
    n_visible = (
        np.diff(characters.offsets)
        - counts["spaces"]
        - counts["breaks"]
        + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    )
    hashes = words.hashes
    text_indices = words.text_numbers
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigrams = (hashes[:-2] * GOLDEN_RATIO + hashes[1:-1]) * GOLDEN_RATIO + hashes[2:]
    within_text = text_indices[:-2] == text_indices[2:]
    ratios = [
        *(
            counts[name] / n_visible
            for name in ("capitals", "digits", "punctuation", "exclamations", "symbols")
        ),
        counts["breaks"] / (counts["breaks"] + n_words),
        np.bincount(text_indices[1:][repeats_previous], minlength=len(texts)) / n_words,
        _count_duplicate_hashes(hashes, text_indices, len(texts)) / n_words,
        _count_duplicate_hashes(
            trigrams[within_text], text_indices[2:][within_text], len(texts)
        )
        / n_words,
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_visible / n_words), *np.arcsin(np.sqrt(ratios))]
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. Stores the covariance's inverse Cholesky factor, so scoring is one product per text."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the joint log-density of the class and each feature row, up to a constant shared by all classes."""
        whitened = np.einsum("nj,ij->ni", features - self.mean, self.inverse_factor)
        return self.log_weight - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier. `classes` holds the (bad, good) Gaussians, or None if training data lacked either class."""

    classes: tuple[Gaussian, Gaussian] | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 50_000,
        pooled_shrinkage: float = 0.2,
        identity_shrinkage: float = 0.01,
    ) -> QualityModel:
        """Fit on a sample of at most `max_labels` rows of `labels` (`doc_id`, and `label` 1 for good or 0 for bad).

        Blank texts, other label values and labels without a document are ignored. Duplicate texts count once.
        """

        def extract_features(texts: list[str]) -> pa.Array:
            return to_list_array(
                text_statistics(texts).ravel(),
                np.arange(len(texts) + 1) * len(STATISTICS),
            )

        texts = sample_labelled_texts(docs, labels, max_labels).filter(
            F.col("text").rlike(r"(?U)\S")
        )
        training_data = texts.select(
            map_texts(texts, extract_features, "ARRAY<DOUBLE>").alias("statistics"),
            "label",
        )
        sample = take_smallest_hashes(training_data, max_labels).toArrow()
        is_good = sample["label"].to_numpy() == 1
        if is_good.all() or not is_good.any():
            return cls(None)
        features = flat(sample["statistics"].combine_chunks())[0].reshape(
            -1, len(STATISTICS)
        )
        return cls(
            fit_regularized_gaussians(
                [features[~is_good], features[is_good]],
                pooled_shrinkage,
                identity_shrinkage,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole `text` is good.

        A null or blank text scores 0. A model not trained on both classes scores every other text 1. Each row
        is scored independently; an existing `score` column is replaced, and all other columns are preserved.
        """
        return docs.withColumn("score", self._score_of(docs))

    def keep_good(self, docs: DataFrame, min_score: float = 0.7) -> DataFrame:
        """Return the rows of `docs` that score at least `min_score`, unchanged."""
        return docs.filter(self._score_of(docs) >= min_score)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the quality score of each text in a batch."""
        has_words = np.array(
            [bool(text) and not text.isspace() for text in texts], float
        )
        if self.classes is None:
            return has_words
        (bad, good), features = self.classes, text_statistics(texts)
        return has_words * logistic(
            good.log_density(features) - bad.log_density(features)
        )

    def _score_of(self, docs: DataFrame) -> Column:
        return map_texts(
            docs, lambda texts: pa.array(self.probabilities(texts)), "DOUBLE"
        )


def fit_regularized_gaussians(
    class_features: list[np.ndarray], pooled_shrinkage: float, identity_shrinkage: float
) -> tuple[Gaussian, ...]:
    """Fit one Gaussian per class, following Friedman, "Regularized Discriminant Analysis" (1989)."""
    priors = np.array([len(features) for features in class_features]) / sum(
        map(len, class_features)
    )
    covariances = np.array(
        [np.cov(features, rowvar=False, bias=True) for features in class_features]
    )
    pooled = np.tensordot(priors, covariances, axes=1)
    # The variance floor keeps the covariances invertible even if each class has a single sample.
    scaled_identity = np.eye(len(pooled)) * max(np.diag(pooled).mean(), 1e-4)
    blended = (1 - pooled_shrinkage) * covariances + pooled_shrinkage * pooled
    shrunk = (1 - identity_shrinkage) * blended + identity_shrinkage * scaled_identity
    return tuple(
        map(
            Gaussian.of,
            [features.mean(axis=0) for features in class_features],
            shrunk,
            priors,
        )
    )


@cache
def _build_character_class_table() -> np.ndarray:
    class_ids = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, character_class in enumerate(_CHARACTER_CLASSES.values()):
        if character_class is not None:
            class_ids[code_points_of(character_class)] = class_id
    return class_ids


def _count_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count, for each text, the hashes that duplicate an earlier hash in the same text."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)
