"""Utilities for vectorised processing of whole texts in batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.arrays import GOLDEN_RATIO, mix64, lengths_to_offsets
from rainledger.session import ship_library

# A task's working memory scales with this value or with its longest text, regardless of partition size.
_SLICE_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return `text` as all operators read it: nulls become empty strings and invalid UTF-8 bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, list[str]]]:
    """Yield the start index and texts of consecutive slices of about 1 MiB, without splitting any text."""
    end_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[1:]
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // _SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*slice_starts, len(texts)]):
        yield start, texts[start:stop].to_pylist()


def map_texts(
    docs: DataFrame, batch_fn: Callable[[list[str]], pa.Array], data_type: str
) -> Column:
    """Return a column that applies `batch_fn` to the texts of `docs` in an Arrow UDF. Only the texts leave the JVM."""
    ship_library(docs.sparkSession)

    @F.arrow_udf(data_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    return apply_in_slices(sanitized_text())


@cache
def code_points_of(character_class: str) -> np.ndarray:
    """Return all code points matched by a regex character class."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    return np.concatenate(
        [
            np.arange(*run.span())
            for run in regex.finditer(f"{character_class}+", all_characters)
        ]
    )


@cache
def lower_case_table(character_class: str) -> np.ndarray:
    """Return a lookup table from each code point to its lowercase form, or to 0 if it is outside the class."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[code_points_of(character_class)] = code_points_of(character_class)
    for upper_code in code_points_of(r"[\p{Lu}\p{Lt}]"):
        if table[upper_code]:
            table[upper_code] = ord(chr(upper_code).lower()[0])
    return table


class Characters:
    """The code points of a batch of texts in one array. A newline is appended to each text and counts as part of it."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32)


class Words:
    """The words (runs of one character class) in a batch of texts, with case-insensitive hashes.

    `starts` and `ends` index into the character array; `offsets` delimits the words of each text.
    """

    def __init__(
        self, characters: Characters, character_class: str, alone: str | None = None
    ) -> None:
        """Split texts into words. Each character in the class `alone` is its own word, for scripts without spaces."""
        codes = lower_case_table(character_class).take(characters.codes)
        in_word = codes != 0
        continues_word = in_word[1:] & in_word[:-1]
        if alone is not None and codes.max() >= code_points_of(alone)[0]:
            is_joinable = lower_case_table(alone).take(characters.codes) == 0
            continues_word &= is_joinable[1:] & is_joinable[:-1]
        self.starts = np.flatnonzero(in_word & ~np.append(False, continues_word))
        self.ends = np.flatnonzero(in_word & ~np.append(continues_word, False)) + 1
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        self.text_numbers = np.repeat(
            np.arange(len(self.offsets) - 1), np.diff(self.offsets)
        )
        self.hashes = _hash_runs(codes, self.starts)


def _hash_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of the codes between consecutive starts. Trailing zeros do not affect the hash."""
    powers = np.multiply.accumulate(np.broadcast_to(GOLDEN_RATIO, len(codes)))
    sums = np.add.reduceat(codes * powers, starts)
    # Each sum is scaled by the power at its start. The complementary power makes that a constant, which is divided out.
    return mix64(
        sums
        * powers[len(codes) - 1 - starts]
        * np.uint64(pow(int(GOLDEN_RATIO), -len(codes), 1 << 64))
    )
