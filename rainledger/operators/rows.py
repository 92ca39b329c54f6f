"""General-purpose DataFrame helpers for null handling, deduplication, joins and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from rainledger.schemas import DAY_KEY

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns: Spark sorts NaN above every number and propagates it through means."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.replace(float("nan"), None, double_columns) if double_columns else df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Zeros and empty strings are not treated as missing."""
    return df.dropna("any")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to its types."""
    return df.selectExpr(
        *[f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema]
    )


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by` value. Null keys are treated as equal.

    This uses an aggregate, so each task shuffles only one row per key regardless of the number of duplicates.
    """
    return _dedupe_by_key(df, keys, order_by, F.min_by)


def dedupe_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` value."""
    return _dedupe_by_key(df, keys, order_by, F.max_by)


def _dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        # Fixed-width types allow a hash aggregate, whereas a struct makes Spark sort on both sides of the shuffle.
        deduped = grouped.agg(
            *[
                agg_func(field.name, order_by[0]).alias(field.name)
                for field in value_fields
            ]
        )
    else:
        value_struct = F.struct(*[field.name for field in value_fields])
        deduped = grouped.agg(
            agg_func(value_struct, F.struct(*order_by)).alias("winner")
        ).select(*keys, "winner.*")
    return deduped.select(*df.columns)


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregated lookup table with one row per key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle, but an
    aggregate grouped by the join keys skips that shuffle. Adding the keys' hash as a join key restores it.
    """
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (df, lookup)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def anti_join_keys(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `excluded_keys`, whose rows should be distinct.

    This uses a left join and a filter because Catalyst pushes an anti join below an aggregate, which would shuffle
    the aggregate's entire input by a potentially skewed key. An outer join is not pushed down.
    """
    flagged = df.join(
        excluded_keys.withColumn("is_listed", F.lit(True)),
        excluded_keys.columns,
        "left",
    )
    return flagged.filter(F.isnull("is_listed")).select(*df.columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle. Larger scans are unchanged.

    Spark sizes scan partitions by compressed bytes, which is a poor estimate of parsing or scoring cost.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small report DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers."""
    structs = F.array(
        *[F.struct(*map(F.lit, record)).cast(schema) for record in records]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(ArrayType(schema)))
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it preserves a report's fixed rows on empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches, keeping duplicates; `source_rank` is 0 for the first batch, which takes precedence."""
    return union_by_name(
        batch.withColumn("source_rank", F.lit(rank))
        for rank, batch in enumerate(batches)
    )


def sort_daily(daily: DataFrame) -> DataFrame:
    """Sort by station, then date. The date is in the range partitioning key, so a large station spans tasks."""
    return daily.orderBy(*DAY_KEY)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def explode_entries(
    key_column: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator expression that emits one row per entry: its key in `key_column`, then its columns."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(key).alias(key_column), *alias_columns(columns))
                for key, columns in entries.items()
            ]
        )
    )
