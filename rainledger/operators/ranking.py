"""Exact row numbers and running totals for groups of any size.

A window function sends a whole group to one task. These operators instead range-partition the rows, process each
partition independently, and apply offsets computed from per-partition totals. The partitioned data is checkpointed
because range boundaries are sampled and could change on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.operators.rows import join_skewed_lookup
from rainledger.sources.storage import checkpoint_to_shared_storage


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row number across the whole DataFrame, in ascending `order_by` order."""
    partitioned = checkpoint_to_shared_storage(
        df.orderBy(*order_by).withColumns(
            {
                "slice_no": F.spark_partition_id(),
                "serial_no": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("slice_no").agg(F.count("*"), F.min("serial_no")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for (partition_id, size, first_row_id), end in zip(
        partition_stats, accumulate(size for _, size, _ in partition_stats), strict=True
    ):
        offsets[partition_id] = end - size - first_row_id
    position = F.col("serial_no") + F.get(F.lit(offsets), "slice_no")
    return partitioned.withColumn(output_column, position).drop("slice_no", "serial_no")


def add_group_row_number(
    df: DataFrame, group_key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`. The group key must not be null."""
    numbered = add_row_number(df, [group_key, *order_by])
    group_stats = numbered.groupBy(group_key).agg(
        F.min("position").alias("group_start"), F.count("*").alias("group_size")
    )
    position = F.col("position") - F.col("group_start")
    return (
        join_skewed_lookup(numbered, group_stats, [group_key])
        .withColumn("position", position)
        .drop("group_start")
    )


def add_running_totals(
    df: DataFrame, group_key: str, order_by: str, count_columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total (`<name>_so_far`) and a group total (`<name>_total`) for each count column.

    The group key must not be null, and `order_by` must be unique within each group.
    """
    partitioned = checkpoint_to_shared_storage(
        df.repartitionByRange(group_key, order_by).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_key)
    preceding_partitions_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_window = (
        Window.partitionBy(group_key, "slice_no")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_offsets = (
        partitioned.groupBy(group_key, "slice_no")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select(
            group_key,
            "slice_no",
            *[
                F.coalesce(
                    F.sum(name).over(preceding_partitions_window), F.lit(0)
                ).alias(f"{name}_so_far")
                for name in count_columns
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_columns
            ],
        )
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in count_columns
    }
    return (
        partitioned.join(partition_offsets, [group_key, "slice_no"])
        .withColumns(running_totals)
        .drop("slice_no")
    )
