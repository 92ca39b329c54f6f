"""Fitted models have no reference SQL, so these tests check held-out accuracy, save/load round trips and invariants."""

import math
from datetime import date

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import functions as F

from rainledger import schemas
from rainledger.models import ensemble
from rainledger.models.ensemble import Boosting, Forest, GroveTooLarge, NoTrainingRows
from rainledger.models.rainfall import RainfallModel
from rainledger.operators.features import (
    FULL_FEATURES,
    LEGACY_FEATURES,
    TrainTestSplit,
    prepare_model_input,
)
from rainledger.plans import modelling, workflows
from rainledger.plans.live import predict_live
from rainledger.queries import (
    AS_OF,
    building_sql,
    live,
    live_sql,
    models,
    streams,
    upkeep_sql,
)
from rainledger.queries.building import get_landed_archive
from rainledger.queries.shared_sql import (
    ENRICHED,
    HISTORY,
    drop_incomplete,
    aggregate_feed_by_day,
    first_per_day,
    with_split,
)
from rainledger.sources.dataset import Dataset
from tests.records import (
    make_current_body,
    make_flat_body,
    make_forecast_body,
    add_row_numbers,
    make_payload,
)
from tests.support import (
    assert_same_rows,
    run_sql,
    get_sample_dir,
    extract_split_stats,
    compute_expected_split_stats,
    to_sorted_tuples,
)

SMALL_FOREST = Forest(n_trees=10, n_groves=2, max_depth=6)


@pytest.fixture(scope="module")
def data(spark):
    return Dataset(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def daily(data):
    return data.read("daily_enriched")


@pytest.fixture(scope="module")
def report(spark, data):
    return models.train_model(spark, data.folder).first()


@pytest.fixture(scope="module")
def scored(spark, data, report):
    return models.score_daily(spark, data.folder)


@pytest.fixture(scope="module")
def groves(spark, data, report):
    paths = RainfallModel.load(
        spark, models.get_or_train_model_path(data)
    ).ensemble.model_paths
    return [RandomForestRegressionModel.load(path) for path in paths]


def collect_predictions(model, df):
    return to_sorted_tuples(model.score(df).select("row_no", "is_test", "prediction"))


def test_forest_outperforms_mean_baseline(data, report):
    assert extract_split_stats(report) == compute_expected_split_stats(
        with_split(drop_incomplete(ENRICHED)), data.folder
    )
    assert report.mae <= report.rmse < 0.8 * report.baseline_rmse


def test_saved_forest_has_expected_hyperparameters(spark, data, groves):
    forest = RainfallModel.load(spark, models.get_or_train_model_path(data)).ensemble
    assert (forest.features, forest.n_trees) == (FULL_FEATURES, 150)
    hyperparams = {
        (m.getMaxDepth(), m.getMinInstancesPerNode(), m.getFeatureSubsetStrategy())
        for m in groves
    }
    assert hyperparams == {(16, 20, "4")}
    assert len({subforest.getSeed() for subforest in groves}) == len(groves)
    assert " in {" not in groves[0].toDebugString, "label codes must split as numbers"


def test_every_leaf_has_at_least_twenty_distinct_training_rows(
    spark, data, daily, groves
):
    train_df = prepare_model_input(
        daily, RainfallModel.load(spark, models.get_or_train_model_path(data)).codes
    ).where("NOT is_test")
    features_df = VectorAssembler(
        inputCols=list(FULL_FEATURES), outputCol="feature_vector"
    ).transform(train_df)
    for subforest in groves:
        leaves_df = (
            subforest.setLeafCol("leaves")
            .transform(features_df)
            .select(F.posexplode(vector_to_array(F.col("leaves"))))
        )
        n_leaves, min_leaf_size = (
            leaves_df.groupBy("pos", "col")
            .count()
            .agg(F.count("*"), F.min("count"))
            .first()
        )
        assert 2 * n_leaves == subforest.totalNumNodes + subforest.getNumTrees
        assert min_leaf_size >= 20


def test_node_limit_applies_per_subforest_and_failed_fit_keeps_previous_model(
    spark, daily, tmp_path, monkeypatch
):
    monkeypatch.setattr(ensemble, "MAX_GROVE_NODES", 20)
    previous_model = RainfallModel.train(
        daily, str(tmp_path), learner=Forest(n_trees=4, n_groves=4, max_depth=3)
    )
    assert previous_model.ensemble.n_nodes > 20
    with pytest.raises(GroveTooLarge):
        RainfallModel.train(
            daily, str(tmp_path), learner=Forest(n_trees=4, n_groves=1, max_depth=3)
        )
    assert collect_predictions(
        RainfallModel.load(spark, str(tmp_path)), daily
    ) == collect_predictions(previous_model, daily)


def test_saved_model_evaluation_matches_training_report(spark, data, report):
    evaluation = models.evaluate_amount(spark, data.folder).first()
    assert evaluation[:2] + evaluation[3:] == pytest.approx(
        report[:2] + report[3:], rel=1e-12
    )
    assert evaluation.test_r2 == pytest.approx(
        1 - evaluation.rmse**2 / evaluation.test_variance
    )


def test_reported_metrics_match_scored_rows(spark, data, report, scored):
    expected_split = run_sql(
        f"SELECT row_no, rainfall, is_test FROM {with_split(drop_incomplete(ENRICHED))}",
        data.folder,
    )
    assert_same_rows(scored.select(*expected_split.column_names), expected_split)
    scored_pdf = scored.toArrow().to_pandas()
    train_pdf = scored_pdf[~scored_pdf.is_test]
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert scored_pdf.prediction.between(
        train_pdf.rainfall.min(), train_pdf.rainfall.max()
    ).all()
    assert math.sqrt(
        ((test_pdf.prediction - test_pdf.rainfall) ** 2).mean()
    ) == pytest.approx(report.rmse)

    metrics = models.evaluate_rain_days(spark, data.folder).first()
    assert [metrics.tn, metrics.fp, metrics.fn, metrics.tp] == list(
        np.bincount(2 * (test_pdf.rainfall > 1) + (test_pdf.prediction > 1))
    )
    assert metrics.rain_precision > metrics.actual_rain_days / metrics.n_test


def test_feature_importances_are_ranked_and_sum_to_one(spark, data, report):
    rows = models.feature_importance(spark, data.folder).collect()
    assert [row.importance_rank for row in rows] == list(range(1, 18))
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert all(
        FULL_FEATURES[row.feature_no - 1] == row.feature and row.importance >= 0
        for row in rows
    )
    assert (rows[0].feature, sum(row.importance for row in rows)) == (
        "humidity",
        pytest.approx(1),
    )


def test_live_predictions_cover_exactly_the_snapshots_with_features(
    spark, data, report
):
    columns = ["station_name", "observed_at", *schemas.LIVE_READINGS]
    flat_df = live.predict_live_flat(spark, data.folder)
    nested_df = live.predict_live_nested(spark, data.folder)
    for provider, predictions_df in (("flat", flat_df), ("nested", nested_df)):
        sql = f"SELECT {', '.join(columns)} FROM ({live_sql.LIVE_FEATURES}) WHERE provider = '{provider}'"
        assert_same_rows(predictions_df.select(*columns), run_sql(sql, data.folder))
        assert all(
            (row.prediction > 0) == (row.verdict == "Rain Expected")
            for row in predictions_df.collect()
        )
    assert set(to_sorted_tuples(flat_df)) <= set(
        to_sorted_tuples(streams.score_stream(spark, data.folder).drop("payload_id"))
    )


def test_live_predictions_are_verified_against_observed_rainfall(spark, data, report):
    verified_df = live.verify_live_estimates(spark, data.folder)
    for provider, query in (
        ("flat", live.predict_live_flat),
        ("nested", live.predict_live_nested),
    ):
        predictions_df = query(spark, data.folder).select(
            *schemas.POLL_KEY, "prediction"
        )
        assert_same_rows(
            verified_df.where(F.col("provider") == provider).select(
                *predictions_df.columns
            ),
            predictions_df,
        )
    daily_rainfall = run_sql(
        f"SELECT station_name, date_of_record, n_precipitation, rainfall FROM {aggregate_feed_by_day()}",
        data.folder,
    )
    observed = {
        row[:2]: row[2:] for row in to_sorted_tuples(daily_rainfall) if row[2] > 0
    }
    outcomes = {
        (True, True): "tp",
        (True, False): "fp",
        (False, True): "fn",
        (False, False): "tn",
    }
    rows = verified_df.collect()
    for row in rows:
        assert (row.n_values, row.rainfall) == observed.get(
            (row.station_name, row.observed_at.date()), (0, None)
        )
        if row.rainfall is None:
            assert (row.error_mm, row.outcome) == (None, "unverified")
        else:
            assert row.error_mm == row.prediction - row.rainfall
            assert row.outcome == outcomes[row.prediction > 1, row.rainfall > 1]
    wet_day_preds, dry_day_preds = (
        [row.prediction for row in rows if row.outcome in labels]
        for labels in (("tp", "fn"), ("fp", "tn"))
    )
    assert np.mean(wet_day_preds) > np.mean(dry_day_preds)


def test_forecast_uses_only_current_day_and_outperforms_mean_baseline(spark, data):
    pairs_sql = f"""(SELECT today.station_name, today.date_of_record + 1 AS forecast_date,
            today.rainfall AS previous_rainfall, tomorrow.rainfall
        FROM {drop_incomplete(first_per_day(ENRICHED))} today LEFT JOIN {first_per_day(ENRICHED)} tomorrow
        ON tomorrow.station_name = today.station_name AND tomorrow.date_of_record = today.date_of_record + 1)"""
    forecasts_df = models.forecast_next_day(spark, data.folder)
    expected = run_sql(
        f"FROM {pairs_sql} WHERE forecast_date >= DATE '2023-01-01'", data.folder
    )
    assert_same_rows(forecasts_df.drop("prediction"), expected)
    y_train = (
        run_sql(
            f"FROM {pairs_sql} WHERE forecast_date < DATE '2023-01-01'", data.folder
        )
        .to_pandas()
        .rainfall
    )
    pdf = forecasts_df.toArrow().to_pandas()
    assert pdf.prediction.between(y_train.min(), y_train.max()).all()
    assert ((pdf.prediction - pdf.rainfall) ** 2).mean() < 0.9**2 * (
        (y_train.mean() - pdf.rainfall) ** 2
    ).mean()


def test_forecast_is_null_without_training_history(spark, data):
    forecasts_df = models.forecast_next_day(spark, data.folder, since=date(1990, 1, 1))
    assert forecasts_df.columns == schemas.FORECASTS.names
    assert to_sorted_tuples(forecasts_df.select("prediction").distinct()) == [(None,)]


def test_live_scoring_matches_daily_scoring_and_records_reject_reasons(
    spark, data, daily, report, table
):
    readings = dict(
        zip(
            schemas.LIVE_READINGS,
            (25.0, 20.0, 30.0, 60.0, 15.0, 8.0, 1010.1),
            strict=True,
        )
    )
    weather_overrides = {
        **readings,
        "date_of_record": date(2025, 2, 15),
        "season": "Winter",
    }
    day_df = (
        daily.dropna()
        .orderBy("row_no")
        .limit(1)
        .withColumns({k: F.lit(v) for k, v in weather_overrides.items()})
    )
    base_location = day_df.first().asDict() | {"season": None}
    location_overrides = {
        "Known": {},
        "Unlevelled": {"elevation": None},
        "Abroad": {"state": "Nowhere"},
    }
    locations = [
        base_location | overrides | {"station_name": name}
        for name, overrides in location_overrides.items()
    ]
    payloads = [
        make_payload(name, "flat", make_flat_body())
        for name in [*location_overrides, "Stranger"]
    ]
    payloads += [
        make_payload("Known", "current", make_current_body()),
        make_payload("Known", "forecast", make_forecast_body()),
    ]
    payloads += [
        make_payload("Half", "current", make_current_body()),
        make_payload("Garbled", "flat", None),
    ]
    model_path = models.get_or_train_model_path(data)
    rejects_table = table("rejects", schemas.LIVE_REJECTS)

    result = predict_live(
        table("payloads", schemas.PAYLOADS, add_row_numbers(payloads, "payload_id")),
        table("locations", schemas.LIVE_LOCATIONS, locations),
        model_path,
        table("estimates", schemas.LIVE_ESTIMATES),
        rejects_table,
    )

    expected = RainfallModel.load(spark, model_path).score(day_df).first().prediction
    assert to_sorted_tuples(result.rows.select("provider", "prediction")) == [
        ("flat", expected),
        ("nested", expected),
    ]
    assert dict(rejects_table.read().select("station_name", "reason").collect()) == {
        "Unlevelled": "missing_attribute",
        "Abroad": "unseen_label",
        "Stranger": "unknown_place",
        "Half": "no_forecast",
        "Garbled": "unusable_payload",
    }


def test_training_is_independent_of_partitioning_and_test_labels(daily, tmp_path):
    forest = Forest(n_trees=4, n_groves=2, max_depth=5)
    model = RainfallModel.train(daily, str(tmp_path), learner=forest)
    test_df = (
        model.score(daily)
        .where("is_test")
        .select("row_no", F.lit(500.0).alias("spoiled"))
    )
    corrupted_df = daily.join(test_df, "row_no", "left").withColumn(
        "rainfall", F.coalesce("spoiled", "rainfall")
    )
    corrupted_df = corrupted_df.drop("spoiled").repartition(5)
    retrained = RainfallModel.train(corrupted_df, str(tmp_path), learner=forest)
    assert collect_predictions(retrained, corrupted_df) == collect_predictions(
        model, daily
    )


@pytest.mark.parametrize(
    "learner",
    [
        Forest(n_trees=5, n_groves=2, max_depth=6, rows_per_task=3000),
        Boosting(n_trees=6),
    ],
)
def test_model_save_load_round_trip(spark, daily, tmp_path, learner):
    model = RainfallModel.train(
        daily,
        str(tmp_path),
        learner=learner,
        split=TrainTestSplit(test_percent=30, seed=1),
    )
    reloaded = RainfallModel.load(spark, str(tmp_path))
    assert collect_predictions(reloaded, daily) == collect_predictions(model, daily)
    assert reloaded.ensemble.importances() == model.ensemble.importances()
    assert reloaded.ensemble.n_trees == learner.n_trees
    metrics = modelling.build_quality_report(reloaded, daily).first()
    assert metrics.rmse < 0.8 * metrics.baseline_rmse
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="lack the district 'Nowhere'"
    ):
        reloaded.score(daily.withColumn("district", F.lit("Nowhere"))).collect()


@pytest.mark.parametrize(
    ("learner", "model_type"),
    [
        (Forest(n_trees=5, n_groves=2, min_leaf_rows=1), RandomForestRegressionModel),
        (Forest(n_trees=2, n_groves=1, max_depth=0), RandomForestRegressionModel),
        (Boosting(n_trees=3), GBTRegressionModel),
    ],
)
def test_batch_scoring_matches_spark_ml(daily, tmp_path, learner, model_type):
    model = RainfallModel.train(daily, str(tmp_path), learner=learner)
    # Split thresholds are midpoints between values, so adding 0.5 puts rows exactly on some of them.
    features_df = prepare_model_input(daily, model.codes).withColumn(
        "month_num", F.col("month_num") + 0.5
    )
    features_df = VectorAssembler(
        inputCols=list(FULL_FEATURES), outputCol="feature_vector"
    ).transform(features_df)
    submodels = [model_type.load(path) for path in model.ensemble.model_paths]

    def get_ordered_predictions(scored_df):
        return [
            prediction
            for _, prediction in to_sorted_tuples(
                scored_df.select("row_no", "prediction")
            )
        ]

    submodel_predictions = [
        get_ordered_predictions(submodel.transform(features_df))
        for submodel in submodels
    ]
    expected = np.average(
        submodel_predictions,
        axis=0,
        weights=[submodel.getNumTrees for submodel in submodels],
    )
    assert get_ordered_predictions(
        model.ensemble.predict(features_df)
    ) == pytest.approx(expected.clip(*model.ensemble.rainfall_range), 1e-12)


def test_empty_training_set_raises_and_saves_no_model(spark, daily, tmp_path):
    with pytest.raises(NoTrainingRows):
        modelling.train_model(daily.where("humidity IS NULL"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        RainfallModel.load(spark, str(tmp_path))


def test_legacy_forest_outperforms_mean_baseline(spark, data):
    result = models.train_legacy_model(spark, data.folder).first()
    assert extract_split_stats(result) == compute_expected_split_stats(
        with_split(drop_incomplete(HISTORY)), data.folder
    )
    assert result.mae <= result.rmse < 0.9 * result.baseline_rmse


def test_training_pipeline_is_idempotent(spark, data):
    daily_table = data.working_copy("daily_fetched")
    cache_table = data.working_copy("moisture_cache")
    enriched_table = data.output("enriched", schemas.DAILY_ENRICHED)
    inputs = (
        data.table("daily_history"),
        data.mappings(),
        get_landed_archive(data),
        daily_table,
        cache_table,
        enriched_table,
    )
    model_path = data.scratch("model")

    first_run = workflows.run_training_pipeline(
        *inputs, model_path, SMALL_FOREST
    ).first()
    second_run = workflows.run_training_pipeline(
        *inputs, model_path, SMALL_FOREST
    ).first()

    assert first_run.n_built == run_sql(building_sql.BUILD_DAILY, data.folder).num_rows
    assert first_run.n_base == first_run.n_built + data.read("daily_fetched").count()
    assert (
        first_run.n_train + first_run.n_test
        == enriched_table.read().dropna().count()
        <= first_run.n_matched
    )
    assert first_run.rmse < 0.9 * first_run.baseline_rmse
    assert tuple(second_run) == pytest.approx((0, *first_run[1:]))
    assert_same_rows(enriched_table.read(), enriched_table.read_backup())


def test_retraining_uses_published_incremental_load(spark, data):
    history_table = data.working_copy("daily_history")
    model_path = data.scratch("model")
    inputs = (
        history_table,
        data.mappings(),
        get_landed_archive(data),
        model_path,
        AS_OF,
    )
    result = workflows.top_up_and_retrain(*inputs, learner=SMALL_FOREST).first()

    published_sql = f"({upkeep_sql.TOP_UP_DAILY})"
    counts_sql = f"""SELECT count(*), count(*) FILTER (is_new), (SELECT count(*) FROM {drop_incomplete(published_sql)} WHERE is_new)
        FROM {published_sql}"""
    assert [result[:3]] == to_sorted_tuples(run_sql(counts_sql, data.folder))
    assert extract_split_stats(result) == compute_expected_split_stats(
        with_split(drop_incomplete(published_sql)), data.folder
    )
    assert result.rmse < 0.9 * result.baseline_rmse
    assert RainfallModel.load(spark, model_path).ensemble.features == LEGACY_FEATURES
