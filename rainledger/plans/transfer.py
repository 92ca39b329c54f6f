"""Jobs that import and export tables as CSV or Parquet."""

from __future__ import annotations

from pyspark.sql import functions as F

from rainledger.plans.result import JobResult
from rainledger.sources.numbering import assign_row_numbers_in_file_order
from rainledger.sources.tables import Table


def copy_table(source: Table, target: Table, append: bool = False) -> JobResult:
    """Overwrite the target with the source's rows, or append them. Each format is inferred from the path's suffix.

    When the source's row numbers are dropped, as for a `plain` target, row order is preserved in the output files.
    """
    source.check_columns()
    df = source.read()
    if "row_no" in df.columns and (append or "row_no" not in target.schema.names):
        df = df.orderBy("row_no").drop("row_no")
    if append:
        target.append(df)
    else:
        target.publish(df)
    return get_table_result(target)


def import_files(path: str, target: Table) -> JobResult:
    """Overwrite the target from files that have all its columns except `row_no`, such as a spreadsheet export.

    Rows are numbered by file name and then by position in the file, which makes row order deterministic.
    """
    source = Table(target.spark, path, target.schema).plain()
    source.check_columns()
    target.publish(assign_row_numbers_in_file_order(source.read()))
    return get_table_result(target)


def get_table_result(table: Table) -> JobResult:
    """Return a table's rows, with a report of its current path and row count."""
    rows = table.read()
    return JobResult(
        rows,
        lambda: rows.agg(
            F.lit(table.current_path()).alias("path"), F.count("*").alias("n_rows")
        ),
    )
