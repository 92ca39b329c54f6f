"""Toxicity scoring with a weighted lexicon.

Texts are folded to normalise homoglyphs and digit substitutions, then an Aho-Corasick automaton matches lexicon terms
outside exception phrases. The term weights, normalised by text length, give the log-odds of toxicity.
Terms, exceptions and weights can be specified manually or learned from labels. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.arrays import logistic
from rainledger.llm.lexicon import TermMatcher, fold
from rainledger.llm.samples import sample_labelled_texts, take_smallest_hashes
from rainledger.llm.texts import map_texts, iter_text_slices
from rainledger.sources.storage import staged

_STEM_LENGTHS = range(3, 8)
# Smoothing constant added to every word count, so that very short texts do not get extreme values.
_PRIOR_WORDS = 50
# Thresholds for selecting a term: toxic document frequency, and the ratio of its mean rates in toxic and clean texts.
_MIN_TOXIC_TEXTS, _MIN_LIFT = 2, 10
# Rates are integers per million words. Every term gets a prior of 0.5 occurrences per 100 clean words.
_PER_WORDS, _PRIOR_CLEAN_RATE = 1_000_000, 5_000
# A stem mostly adds false positives if one longer term accounts for this fraction of its rate in toxic texts.
_STEM_DOMINANCE_RATIO = 0.75
# A phrase becomes an exception if it occurs in at least this many clean texts and in no toxic text.
_MIN_CLEAN_TEXTS = 3
_RIDGE, _FIT_STEPS = 0.3, 400


@dataclass(frozen=True)
class ToxicityLexicon:
    """Folded terms with their weights, folded exception phrases, and the bias (log-odds of a text with no matches)."""

    weights: Mapping[str, float]
    exceptions: Sequence[str]
    bias: float

    @classmethod
    def of(
        cls,
        weights: Mapping[str, float],
        exceptions: Sequence[str] = (),
        bias: float = -3.0,
    ) -> ToxicityLexicon:
        """Build a lexicon from raw words and phrases. A term ending in `*` matches any word with that prefix."""
        term_pairs = zip(weights, fold(list(weights)), strict=True)
        terms = [
            folded[:-1] if raw.endswith("*") else folded for raw, folded in term_pairs
        ]
        return cls(
            dict(zip(terms, weights.values(), strict=True)), fold(exceptions), bias
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Sequence[str] = (),
        max_labels: int = 20_000,
        max_terms: int = 1000,
    ) -> ToxicityLexicon:
        """Fit on a sample of at most `max_labels` rows of `labels` (`doc_id`, and `label`: 1 for toxic, 0 for clean).

        Terms are the words and stems overrepresented in toxic texts. A phrase made of a term and an adjacent word is
        added to `exceptions` if it occurs only in clean texts. Weights are fitted by logistic regression with balanced
        class weights. Other label values and labels without a matching document are ignored, and texts are
        deduplicated. If either class is missing, the lexicon is empty and flags nothing as toxic.
        """
        sample = sample_labelled_texts(docs, labels, max_labels)
        folded = staged(
            sample.withColumn(
                "text", map_texts(sample, lambda texts: pa.array(fold(texts)), "STRING")
            )
        )
        class_counts = dict(folded.groupBy("label").count().collect())
        terms = (
            _select_informative_terms(folded, class_counts, max_terms)
            if len(class_counts) == 2
            else []
        )
        if not terms:
            return cls.of({}, exceptions)
        phrases = fold(exceptions) + _find_exception_phrases(
            folded, TermMatcher(terms), max_terms
        )
        bias, *weights = _fit_weights(
            folded, TermMatcher(terms, phrases), len(terms), max_labels
        )
        return cls(
            {
                term: weight
                for term, weight in zip(terms, weights, strict=True)
                if weight > 0
            },
            phrases,
            bias,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and the folded `terms` matched anywhere in `text`, in lexicon order.

        Null and empty texts match no terms and get the lowest score. Rows are scored independently. Existing
        `score` and `terms` columns are overwritten, and all other columns are preserved.
        """
        terms = list(self.weights)
        weights = list(self.weights.values())
        matcher = TermMatcher(terms, self.exceptions)

        def score_texts(texts: list[str]) -> pa.Array:
            matches_by_text = [_term_densities(matcher, text) for text in fold(texts)]
            weighted_sums = np.array(
                [
                    sum(weights[term] * density for term, density in matches)
                    for matches in matches_by_text
                ],
                float,
            )
            matched_terms = pa.array(
                [
                    [terms[term].strip() for term, _ in matches]
                    for matches in matches_by_text
                ],
                pa.list_(pa.string()),
            )
            return pa.StructArray.from_arrays(
                [logistic(self.bias + weighted_sums), matched_terms], ["score", "terms"]
            )

        prediction = map_texts(docs, score_texts, "score DOUBLE, terms ARRAY<STRING>")
        return docs.withColumns(
            {"score": prediction["score"], "terms": prediction["terms"]}
        )


def _term_densities(matcher: TermMatcher, folded: str) -> list[tuple[int, float]]:
    """Return each matched term's index and count, normalised to a 50-word text.

    Scaling by the square root of the length keeps incidental matches from accumulating in long texts, without
    overly diluting a short toxic passage.
    """
    scale = 10 / _length(folded) ** 0.5
    return [
        (term, count * scale) for term, count in sorted(matcher.counts(folded).items())
    ]


def _length(folded: str) -> int:
    return folded.count(" ") - 1 + _PRIOR_WORDS


def _term_counts(
    folded: DataFrame, extract_terms: Callable[[str], Iterable[str]]
) -> DataFrame:
    """Return the `toxic` and `clean` document frequencies and the summed `toxic_rate` and `clean_rate` per `term`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for _, texts in iter_text_slices(
                    batch.filter(pc.equal(batch["label"], label))["text"]
                ):
                    doc_freqs, rates = Counter(), Counter()
                    for text in texts:
                        term_freqs, length = Counter(extract_terms(text)), _length(text)
                        doc_freqs.update(term_freqs.keys())
                        rates.update(
                            {
                                term: freq * _PER_WORDS // length + 1
                                for term, freq in term_freqs.items()
                            }
                        )
                    if doc_freqs:
                        sums = {
                            "texts": list(doc_freqs.values()),
                            "rate": [rates[term] for term in doc_freqs],
                        }
                        yield pa.record_batch(
                            {
                                "term": list(doc_freqs),
                                "label": pa.repeat(label, len(doc_freqs)),
                                **sums,
                            }
                        )

    is_toxic = F.col("label")
    is_clean = 1 - F.col("label")
    partial_counts = folded.mapInArrow(
        count_terms, "term STRING, label LONG, texts LONG, rate LONG"
    )
    return partial_counts.groupBy("term").agg(
        F.sum(is_toxic * F.col("texts")).alias("toxic"),
        F.sum(is_clean * F.col("texts")).alias("clean"),
        F.sum(is_toxic * F.col("rate")).alias("toxic_rate"),
        F.sum(is_clean * F.col("rate")).alias("clean_rate"),
    )


def _words_and_stems(folded: str) -> Iterator[str]:
    words = [f" {word} " for word in folded.split()]
    yield from words
    for length in _STEM_LENGTHS:
        yield from [word[: length + 1] for word in words if len(word) > length + 1]


def _select_informative_terms(
    folded: DataFrame, class_counts: Mapping[int, int], max_terms: int
) -> list[str]:
    """Select the terms most indicative of toxicity, dropping stems whose rate comes mostly from one longer term.

    Rates are compared instead of document frequencies, because a long clean text contains almost any stem once.
    """
    lift = (F.col("toxic_rate") / class_counts[1]) / (
        (F.col("clean_rate") + _PRIOR_CLEAN_RATE) / class_counts[0]
    )
    is_informative = (F.col("toxic") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT)
    ranked = (
        _term_counts(folded, _words_and_stems)
        .filter(is_informative)
        .orderBy(-F.col("toxic") * F.log(lift), "term")
    )
    rates = dict(ranked.select("term", "toxic_rate").limit(max_terms).collect())
    stem_term_pairs = [
        (term[:end], term)
        for term in rates
        for end in range(len(term))
        if term[:end] in rates
    ]
    redundant_stems = {
        stem
        for stem, term in stem_term_pairs
        if rates[term] >= _STEM_DOMINANCE_RATIO * rates[stem]
    }
    return [term for term in rates if term not in redundant_stems]


def _find_exception_phrases(
    folded: DataFrame, matcher: TermMatcher, max_phrases: int
) -> list[str]:
    def iter_context_phrases(text: str) -> Iterator[str]:
        for _, start, end in matcher.matches(text):
            word_end = text.index(" ", end - 1) + 1
            if start > 0:
                yield text[text.rindex(" ", 0, start) : word_end]
            if word_end < len(text):
                yield text[start : text.index(" ", word_end) + 1]

    clean_phrases = _term_counts(folded, iter_context_phrases).filter(
        f"toxic = 0 AND clean >= {_MIN_CLEAN_TEXTS}"
    )
    return [
        row.term
        for row in clean_phrases.orderBy(F.desc("clean"), "term")
        .limit(max_phrases)
        .collect()
    ]


def _fit_weights(
    folded: DataFrame, matcher: TermMatcher, n_terms: int, max_rows: int
) -> list[float]:
    """Fit on the term densities of the sampled texts, and return the bias followed by the term weights."""
    entry_type = pa.list_(pa.struct({"term": pa.int32(), "density": pa.float64()}))

    def extract_features(texts: list[str]) -> pa.Array:
        return pa.array(
            [[(-1, 1.0), *_term_densities(matcher, text)] for text in texts], entry_type
        )

    entries = map_texts(
        folded, extract_features, "ARRAY<STRUCT<term INT, density DOUBLE>>"
    ).alias("entries")
    sample = take_smallest_hashes(
        folded.select(F.xxhash64("text").alias("text_hash"), "label", entries), max_rows
    ).toArrow()
    term, density = (
        field.to_numpy() for field in pc.list_flatten(sample["entries"]).flatten()
    )
    rows = pc.list_parent_indices(sample["entries"]).to_numpy()
    return _fit_sign_constrained_regression(
        rows, term + 1, density, sample["label"].to_numpy(), n_terms + 1
    ).tolist()


def _fit_sign_constrained_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_columns: int,
) -> np.ndarray:
    """Fit ridge logistic regression on a sparse matrix using accelerated projected gradient descent.

    Column 0 is the bias. It is constrained to be negative and the weights non-negative, so that only matched
    terms can make a text toxic.
    """
    sample_weights = (len(labels) / (2 * np.bincount(labels)))[labels]
    ridge = np.append(0.0, np.full(n_columns - 1, _RIDGE))
    curvature = (
        np.bincount(
            columns,
            values * (sample_weights * np.bincount(rows, values))[rows],
            n_columns,
        )
        / 4
        + ridge
    )
    weights = lookahead = np.zeros(n_columns)
    for step in range(_FIT_STEPS):
        errors = sample_weights * (
            logistic(np.bincount(rows, values * lookahead[columns])) - labels
        )
        updated = (
            lookahead
            - (
                np.bincount(columns, values * errors[rows], n_columns)
                + ridge * lookahead
            )
            / curvature
        )
        updated = np.append(min(updated[0], -1.0), np.maximum(updated[1:], 0.0))
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights
