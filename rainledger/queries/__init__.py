"""Predefined queries over a dataset folder. Each takes `(spark, folder)` and returns a DataFrame.

The folder is treated as read-only. Queries that run a job do a dry run on working copies in the shared scratch
folder. Most modules have a matching `*_sql` module with equivalent DuckDB reference SQL.
"""

from datetime import date

# Default as-of date. Queries never read the system clock, so results are reproducible.
AS_OF = date(2025, 2, 15)
