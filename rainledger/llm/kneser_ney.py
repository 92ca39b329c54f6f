"""Character-level interpolated Kneser-Ney models, stored in sorted hash arrays.

Each n-gram is packed into a 64-bit integer with 16 bits per character and the predicted character in the lowest
bits. Masking gives its lower-order n-grams, and a right shift gives its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.arrays import mix64, lengths_to_offsets
from rainledger.llm.texts import Characters, lower_case_table
from rainledger.operators.rows import join_skewed_lookup, union_by_name
from rainledger.sources.storage import staged

ORDER = 4
_BITS = 16
_SPACE = ord(" ")


def ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offset into that array.

    Texts are normalized to lower-case runs of letters and marks, each followed by a space.
    """
    characters = Characters(texts)
    letters = lower_case_table(r"[\p{L}\p{M}]").take(characters.codes)
    is_letter = letters != 0
    keep_mask = is_letter | np.append(False, is_letter[:-1])
    symbols = np.maximum(letters[keep_mask], _SPACE)
    # Map the rare letters that need more than 16 bits into the unused surrogate range, where they may collide.
    symbols[symbols > 0xFFFF] = 0xD800 | symbols[symbols > 0xFFFF] & 0x7FF
    offsets = lengths_to_offsets(characters.count(keep_mask))
    columns = np.full((len(symbols) + ORDER, ORDER), _SPACE, "<u2")
    for lag in range(ORDER):
        columns[lag : lag + len(symbols), lag] = symbols
        columns[offsets[:-1, None] + np.arange(lag), lag] = _SPACE
    return columns[: len(symbols)].view("<u8").ravel(), offsets


def discounted_probabilities(counts: DataFrame) -> DataFrame:
    """Compute the discounted probability (`share`) and `occurrences` of each n-gram at every `order`.

    `counts` holds the `count` per `model` and highest-order `gram`. `share` is the discounted count divided by
    the context total. Lower orders use continuation counts (the number of distinct preceding characters), and
    each order's discount is estimated from the number of n-grams with counts of one and two.
    """
    counts_by_order = [
        staged(counts).withColumns(
            {"order": F.lit(ORDER), "occurrences": F.col("count")}
        )
    ]
    for order in range(ORDER - 1, 0, -1):
        by_suffix = counts_by_order[-1].groupBy(
            "model", F.col("gram").bitwiseAND(_mask(order)).alias("gram")
        )
        continuation_counts = by_suffix.agg(
            F.count("*").alias("count"), F.sum("occurrences").alias("occurrences")
        )
        counts_by_order.append(continuation_counts.withColumn("order", F.lit(order)))
    grams = staged(union_by_name(counts_by_order)).withColumn(
        "context", F.shiftrightunsigned("gram", _BITS)
    )
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    discounts = grams.groupBy("model", "order").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    totals = grams.groupBy("model", "order", "context").agg(
        F.sum("count").alias("total")
    )
    joined = join_skewed_lookup(
        grams.join(staged(discounts), ["model", "order"]),
        totals,
        ["model", "order", "context"],
    )
    discounted_prob = (F.col("count") - F.col("discount")) / F.col("total")
    return joined.select(
        "model", "order", "gram", discounted_prob.alias("share"), "occurrences"
    )


@dataclass(frozen=True)
class HashArray:
    """A map from 64-bit keys to numbers, stored as parallel arrays of sorted key hashes and values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indexes = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indexes] == hashes, self.values[indexes], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities (`shares`) and context backoff weights (`leftovers`), from unigrams up."""

    shares: tuple[HashArray, ...]
    leftovers: tuple[HashArray, ...]

    @classmethod
    def of(cls, entries: pa.Table) -> KneserNey:
        """Build from any subset of one model's `discounted_probabilities`. Pruned mass goes to the backoff weights."""
        prob_tables, backoff_tables = [], []
        for order in range(1, ORDER + 1):
            order_entries = entries.filter(pc.field("order") == order).sort_by("gram")
            grams = order_entries["gram"].to_numpy().view(np.uint64)
            discounted_probs = order_entries["share"].to_numpy()
            contexts, context_indexes = np.unique(grams >> _BITS, return_inverse=True)
            prob_tables.append(HashArray.of(grams, discounted_probs))
            backoff_tables.append(
                HashArray.of(
                    contexts, 1 - np.bincount(context_indexes, discounted_probs)
                )
            )
        return cls(tuple(prob_tables), tuple(backoff_tables))


def probabilities(
    models: Sequence[KneserNey], grams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last character given its context."""
    levels = []
    for order in range(ORDER, 0, -1):
        grams = grams & _mask(order)
        hashes, first_indexes, inverse = np.unique(
            mix64(grams), return_index=True, return_inverse=True
        )
        grams = grams[first_indexes]
        levels.insert(
            0, (hashes, *np.unique(mix64(grams >> _BITS), return_inverse=True), inverse)
        )
    for model in models:
        probs = 1 / (1 << _BITS)
        for prob_table, backoff_table, level in zip(
            model.shares, model.leftovers, levels, strict=True
        ):
            hashes, contexts, context_indexes, inverse = level
            probs = (
                prob_table.get(hashes, 0.0)
                + backoff_table.get(contexts, 1.0)[context_indexes] * probs
            )[inverse]
        yield probs


def cross_entropies(
    models: Sequence[KneserNey], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text (row) and model (column), and the normalized text lengths."""
    grams, offsets = ngrams(texts)
    lengths = np.diff(offsets)
    encoded = pa.array(grams).dictionary_encode()
    gram_indexes = encoded.indices.to_numpy().astype(np.intp)
    bits = np.zeros((len(texts), len(models)))
    for model_index, probs in enumerate(
        probabilities(models, encoded.dictionary.to_numpy())
    ):
        bits[lengths > 0, model_index] = np.add.reduceat(
            (-np.log2(probs))[gram_indexes], offsets[:-1][lengths > 0]
        )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _mask(n_characters: int) -> int:
    return (1 << _BITS * n_characters) - 1
