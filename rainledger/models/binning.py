"""Feature binning: encode training rows as one byte per feature, in blocks that Spark caches across the cluster."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With a serialized storage level, Spark would compress the blocks and decompress them on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

_MAX_BINS = 256
_ROWS_FOR_THRESHOLDS = 10_000
_ROWS_PER_CACHED_PARTITION = 4_000_000


class Block(NamedTuple):
    """A batch of binned training rows. `bins` has shape (n_features, n_rows)."""

    number: int
    bins: np.ndarray
    target: np.ndarray


def split_thresholds(
    features: DataFrame, n_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return the candidate split thresholds for each column.

    They match the quantiles that Spark ML's tree estimators choose for the same rows and seed. This requires the
    JVM sampler, because the Python sampler selects different rows.
    """
    if not 2 <= max_bins <= _MAX_BINS:
        raise ValueError(f"max_bins must lie between 2 and {_MAX_BINS}")
    spark = features.sparkSession
    n_bins = min(max_bins, n_rows)
    fraction = min(1.0, max(n_bins**2, _ROWS_FOR_THRESHOLDS) / n_rows)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = features._jdf.javaRDD().sample(False, fraction, sample_seed)
        features = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, features._jdf.schema()),
            spark,
        )
    return [
        _quantile_thresholds(column.to_numpy(), fraction * n_rows, n_bins)
        for column in features.toArrow().columns
    ]


def _quantile_thresholds(
    sample: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. A sample smaller than `n_expected` is zero-padded."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 1e-6:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    split_indices = []
    cumulative_counts = counts.cumsum().tolist()
    target_count = stride = n_expected / n_bins
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target_count) < abs(
            cumulative_counts[idx + 1] - target_count
        ):
            split_indices.append(idx)
            target_count += stride
    return midpoints[split_indices[: _MAX_BINS - 1]]


def build_binned_blocks(
    examples: DataFrame, n_rows: int, thresholds: Sequence[np.ndarray]
) -> RDD[Block]:
    """Bin each partition of `examples` into one block. The last column must be the target.

    Training scans the blocks many times, so they are coalesced into the fewest partitions that keep every core busy.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, targets = [], []
        for batch in batches:
            *columns, target = values = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            if not all(np.isfinite(column).all() for column in values):
                raise ValueError(
                    "features and rainfall must not be null, NaN or infinite"
                )
            bins.append(
                np.array(list(map(np.searchsorted, thresholds, columns)), np.uint8)
            )
            targets.append(target.tobytes())
        if bins:
            yield pa.record_batch(
                {"bins": [np.hstack(bins).tobytes()], "target": [b"".join(targets)]}
            )

    def decode(row) -> Block:
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(thresholds), -1)
        return Block(row.number, bins, np.frombuffer(row.target))

    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    encoded = examples.mapInArrow(encode, "bins BINARY, target BINARY").withColumn(
        "number", F.spark_partition_id()
    )
    return encoded.rdd.coalesce(
        n_cores * math.ceil(n_rows / (n_cores * _ROWS_PER_CACHED_PARTITION))
    ).map(decode)
