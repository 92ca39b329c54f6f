"""Assign row numbers that record insertion order, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.operators.rows import union_by_name
from rainledger.sources.storage import staged

# Number of low bits that `monotonically_increasing_id` uses for a row's offset within its partition.
_ROW_OFFSET_BITS = 33
_MAX_PARTITIONS = 1 << 24


def row_no_after(last_row_no: int) -> Column:
    """Generate unique row numbers above `last_row_no`, increasing in the current row order."""
    return F.monotonically_increasing_id() + F.lit(last_row_no + 1)


def close_row_no_after(last_row_no: int) -> Column:
    """Generate unique, unordered row numbers above `last_row_no`.

    The range grows with the size of the largest partition rather than the partition count, so a stream of small
    batches can run for decades without overflow.
    """
    row_offset = F.monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    return (
        row_offset * _MAX_PARTITIONS + F.spark_partition_id() + F.lit(last_row_no + 1)
    )


def assign_row_numbers_in_file_order(
    scan: DataFrame, last_row_no: int = 0
) -> DataFrame:
    """Assign consecutive row numbers to a file scan, ordered by file name and then position within the file.

    The files are parsed once. The single-partition window processes only one row per file block.
    """
    block_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
    staged_rows = staged(
        scan.withColumns(
            {"block": block_key, "row_no": F.monotonically_increasing_id()}
        )
    )
    block_stats = staged_rows.groupBy("block").agg(
        F.count("*").alias("n_rows"), F.max("row_no").alias("highest")
    )
    block_offset = (
        F.sum("n_rows").over(Window.orderBy("block")) + last_row_no - F.col("highest")
    )
    rows_with_offsets = staged_rows.join(
        staged(block_stats.select("block", block_offset.alias("shift"))), "block"
    )
    return rows_with_offsets.select(
        (F.col("row_no") + F.col("shift")).alias("row_no"), *scan.columns
    )


class RowNumberedFileSource:
    """File source that adds stable row numbers. Rows from new files are numbered after the existing rows."""

    def __init__(self) -> None:
        self._file_names: set[str] = set()
        self._parts: list[DataFrame] = []

    def read(self, scan: DataFrame) -> DataFrame:
        """Return all rows with their row numbers, given a fresh scan of the directory."""
        new_file_names = {
            path.rpartition("/")[2] for path in scan.inputFiles()
        } - self._file_names
        if not self._parts:
            self._parts.append(assign_row_numbers_in_file_order(scan))
        elif new_file_names:
            new_rows = scan.filter(F.col("_metadata.file_name").isin(new_file_names))
            self._parts.append(
                assign_row_numbers_in_file_order(
                    new_rows, union_by_name(self._parts).count()
                )
            )
        self._file_names |= new_file_names
        return union_by_name(self._parts)
