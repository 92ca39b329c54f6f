"""Pre-filters that use another DataFrame's values to prune a large scan before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 1 << 17


def build_membership_filter(df: DataFrame, column: str) -> Column:
    """Build a single-hash Bloom filter predicate that matches every value of `column` in `df`.

    The bitmap is capped at 1 MiB regardless of row count. The false positive rate is at most 1/64 for up to
    130,000 values and rises beyond that, so follow it with an exact join where false positives matter.
    """
    hashed = F.xxhash64(column)
    word_index = F.shiftrightunsigned(hashed, 6)
    bit_index = F.pmod(hashed, 64).cast("int")
    nonzero_words = df.groupBy(word_index % _MAX_WORDS).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    )
    word_indices, bitmasks = (
        values.to_numpy() for values in nonzero_words.toArrow().columns
    )
    words = np.zeros(min(2 << len(word_indices).bit_length(), _MAX_WORDS), np.int64)
    np.bitwise_or.at(words, word_indices % len(words), bitmasks)
    # Send the bitmap as a string so it reaches the JVM in one call. Catalyst constant-folds it into an array.
    bitmap = F.split(F.lit(",".join(map(str, words.tolist()))), ",").cast("array<long>")
    return (
        F.getbit(F.get(bitmap, (word_index % len(words)).cast("int")), bit_index) == 1
    )


def build_range_filter(df: DataFrame, column: str) -> Column | None:
    """Build a min/max predicate on `column` for file skipping, or return None if it has no non-null values."""
    min_value, max_value = df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    if min_value is None:
        return None
    data_type = df.schema[column].dataType
    return F.col(column).between(
        F.lit(min_value).cast(data_type), F.lit(max_value).cast(data_type)
    )
