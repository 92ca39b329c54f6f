"""Model error analysis, pairwise model comparison and naive baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.dates import season_of
from rainledger.functions.exact import (
    exact_difference,
    exact_square,
    exact_sum,
    exact_sum_sort_key,
)
from rainledger.functions.statistics import (
    mean_absolute_error,
    safe_divide,
    root_mean_squared_error,
    total,
)
from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM, is_rain
from rainledger.operators.metrics import confusion_counts, error, held_out
from rainledger.operators.rows import (
    dedupe_first,
    join_skewed_lookup,
    alias_columns,
    explode_entries,
)
from rainledger.operators.series import daily_rainfall
from rainledger.schemas import DAY_KEY


def error_by_state_season(
    scored: DataFrame, catalog: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compute each model's test errors, false positives and false negatives by state and season.

    Stations with an unknown state are grouped under null. Scores are pre-aggregated per station before the
    catalog join, so only the aggregates are shuffled.
    """
    confusion_aggs = confusion_counts(threshold)
    station_aggs = {
        "n_rows": F.count("*"),
        "absolute_error": F.sum(F.abs(error())),
        "squared_error": F.sum(error() * error()),
        "rainfall": F.sum("rainfall"),
        "prediction": F.sum("prediction"),
        "false_alarms": confusion_aggs["fp"],
        "misses": confusion_aggs["fn"],
    }
    n_rows = F.col("n_rows")
    return (
        held_out(scored)
        .groupBy(
            "model_name", "station_name", season_of("date_of_record").alias("season")
        )
        .agg(*alias_columns(station_aggs))
        .join(catalog.select("station_name", "state"), "station_name", "left")
        .groupBy("model_name", "state", "season")
        .agg(*[F.sum(name).alias(name) for name in station_aggs])
        .select(
            "model_name",
            "state",
            "season",
            n_rows,
            (F.col("absolute_error") / n_rows).alias("mae"),
            F.sqrt(F.col("squared_error") / n_rows).alias("rmse"),
            (F.col("rainfall") / n_rows).alias("mean_rainfall"),
            (F.col("prediction") / n_rows).alias("mean_prediction"),
            "false_alarms",
            "misses",
        )
    )


def worst_stations(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each model's `top_n` stations by total squared test error, breaking ties by ascending name.

    Grouping sets compute the model total in the same aggregation, as a null-station row that always ranks first.
    Spark applies the rank limit in each task before the shuffle, so no task has to gather all of a model's stations.
    """
    squared_residual = exact_square(F.col("miss"))
    squared_error = F.col("squared_error")
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("size"), F.asc_nulls_first("station_name")
    )
    return (
        held_out(scored)
        .withColumn("miss", exact_difference(F.col("prediction"), F.col("rainfall")))
        .groupingSets(
            [["model_name"], ["model_name", "station_name"]],
            "model_name",
            "station_name",
        )
        .agg(
            *alias_columns(
                {
                    "n_rows": F.count("*"),
                    "squared_error": exact_sum(squared_residual),
                    "size": exact_sum_sort_key(squared_residual),
                }
            )
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .select(
            "model_name",
            (F.col("place") - 1).alias("error_rank"),
            "station_name",
            "n_rows",
            squared_error,
            F.sqrt(squared_error / F.col("n_rows")).alias("rmse"),
            safe_divide(
                squared_error,
                F.max(squared_error).over(Window.partitionBy("model_name")),
            ).alias("error_share"),
        )
        .filter(F.col("error_rank") > 0)
    )


def compare_models(
    scored: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compare each pair of models on their shared test station-days, using each model's first row per station-day.

    Station-days are pre-aggregated by which models scored them and which of those classified them correctly.
    Model pairs are then generated once per distinct combination rather than once per station-day.
    """
    is_correct = is_rain(F.col("prediction"), threshold) == is_rain(
        F.col("rainfall"), threshold
    )
    test_results = held_out(scored).select(
        "row_no",
        "model_name",
        *DAY_KEY,
        is_correct.alias("is_right"),
        F.abs(error()).alias("miss"),
    )
    results_by_day = (
        dedupe_first(test_results, ["model_name", *DAY_KEY])
        .groupBy(*DAY_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("model_name", "is_right", "miss"))
            ).alias("entries")
        )
    )
    grouping_columns = [
        F.col("entries.model_name").alias("models"),
        F.col("entries.is_right").alias("were_right"),
    ]
    totals = (
        results_by_day.select(*grouping_columns, F.inline("entries"))
        .groupBy("models", "were_right", "model_name", "is_right")
        .agg(F.count("*").alias("n_days"), F.sum("miss").alias("miss"))
    )
    model_pairs = totals.select(
        "*",
        F.inline(F.arrays_zip("models", "were_right")).alias("rival", "rival_is_right"),
    )
    is_model_a = F.col("model_name") < F.col("rival")
    only_this_model_correct = F.col("is_right") & ~F.col("rival_is_right")

    def count_days_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("n_days")))

    return (
        model_pairs.filter(F.col("model_name") != F.col("rival"))
        .groupBy(
            F.least("model_name", "rival").alias("model_a"),
            F.greatest("model_name", "rival").alias("model_b"),
        )
        .agg(
            count_days_if(is_model_a).alias("n_days"),
            (
                F.sum(F.when(is_model_a, F.col("miss"))) / count_days_if(is_model_a)
            ).alias("mae_a"),
            (
                F.sum(F.when(~is_model_a, F.col("miss"))) / count_days_if(is_model_a)
            ).alias("mae_b"),
            count_days_if(is_model_a & only_this_model_correct).alias("only_a_right"),
            count_days_if(~is_model_a & only_this_model_correct).alias("only_b_right"),
        )
    )


def naive_baselines(df: DataFrame) -> DataFrame:
    """Compute test errors for three naive baselines from complete daily rows with an `is_test` column.

    The baselines are the global training mean, the training mean per station and calendar month, and the previous
    day's rainfall. The last two fall back to the global mean when null. The input is scanned four times, so
    materialize it first if it is expensive to compute.
    """
    df = df.withColumn("month_num", F.month("date_of_record"))
    train = df.filter(~F.col("is_test"))
    month_means = train.groupBy("station_name", "month_num").agg(
        F.avg("rainfall").alias("station_month_mean")
    )
    lagged_rainfall = daily_rainfall(df).select(
        "station_name",
        F.date_add("date_of_record", 1).alias("date_of_record"),
        F.col("rainfall").alias("yesterday"),
    )
    predictions = df.filter("is_test").withColumn(
        "global_mean", train.agg(F.avg("rainfall")).scalar()
    )
    predictions = join_skewed_lookup(
        predictions, month_means, ["station_name", "month_num"], "left"
    )
    predictions = join_skewed_lookup(predictions, lagged_rainfall, DAY_KEY, "left")

    def build_metrics(baseline: str) -> dict[str, Column]:
        residual = F.coalesce(baseline, "global_mean") - F.col("rainfall")
        return {
            "n_test": F.count("*"),
            "n_fallback": F.count_if(
                F.isnull(baseline) & F.lit(baseline != "global_mean")
            ),
            "mae": mean_absolute_error(residual),
            "rmse": root_mean_squared_error(residual),
        }

    baselines = {
        name: build_metrics(name)
        for name in ("global_mean", "station_month_mean", "yesterday")
    }
    return predictions.select(explode_entries("baseline", baselines))
