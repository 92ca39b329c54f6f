"""Helpers for tables with Hive-style `name=value` partition directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.schemas import STRING
from rainledger.sources.storage import HadoopPath

# Partition column derived by the library. Partition pruning lets lookups of a few stations skip most files.
STATION_BUCKET = "station_bucket"
_NUM_STATION_BUCKETS = 256


class UnsupportedLayoutError(ValueError):
    """Raised when a table's file layout would cause rows to be lost."""


def station_bucket() -> Column:
    """Compute `STATION_BUCKET` by hashing the station name."""
    return F.pmod(F.xxhash64("station_name"), _NUM_STATION_BUCKETS).cast("int")


def partition_columns(directory: HadoopPath) -> list[str]:
    """Return a table's partition column names, outermost first, or an empty list if it is unpartitioned or missing."""
    partition_name = directory.first_folder("[^._]*=*")
    if partition_name is None:
        return []
    if directory.holds("{part-*,[^._]*.parquet,[^._]*.csv}"):
        raise UnsupportedLayoutError(
            f"{directory.path} has files beside its partition folders, and Spark would ignore them"
        )
    return [
        partition_name.partition("=")[0],
        *partition_columns(directory / partition_name),
    ]


def prepare_partitioned_write(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Prepare a DataFrame for a partitioned write, preserving row order within each partition."""
    if not partition_cols:
        return df
    if STATION_BUCKET in partition_cols:
        df = df.withColumn(STATION_BUCKET, station_bucket())
    for name in partition_cols:
        if df.schema[name].dataType == STRING:
            empty_value_error = F.raise_error(
                f"a partition folder cannot tell an empty {name} from a missing one"
            )
            df = df.withColumn(
                name,
                F.when(F.col(name) == "", empty_value_error).otherwise(F.col(name)),
            )
    indexed_rows = df.withColumn("place", F.monotonically_increasing_id())
    return indexed_rows.sortWithinPartitions(*partition_cols, "place").drop("place")
