"""Tests that training minimizes the number of passes over the input table."""

from datetime import date

from rainledger import schemas
from rainledger.models.ensemble import Forest
from rainledger.models.rainfall import RainfallModel
from rainledger.operators.features import assign_split
from tests.records import make_daily_row, make_date_range, add_row_numbers
from tests.support import make_df, to_sorted_tuples


def test_label_codes_and_training_set_size_are_computed_in_one_pass(spark, tmp_path):
    days = make_date_range(date(2024, 1, 1), 50)
    records = [
        make_daily_row("A", day, rainfall=float(i), district=f"D{i:02d}")
        for i, day in enumerate(days)
    ]
    records.append(
        make_daily_row(
            "B", days[0], rainfall=900.0, district="Incomplete", humidity=None
        )
    )
    daily_df = make_df(spark, add_row_numbers(records), schemas.DAILY_ENRICHED)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = daily_df.coalesce(1).mapInArrow(count_rows, daily_df.schema)
    model = RainfallModel.train(
        instrumented_df, str(tmp_path), learner=Forest(n_trees=1)
    )

    assert rows_read.value == 2 * len(records)
    train_rainfall = [
        row.rainfall
        for row in assign_split(daily_df.dropna()).filter("NOT is_test").collect()
    ]
    assert model.ensemble.rainfall_range == (min(train_rainfall), max(train_rainfall))
    district_codes_df = model.codes.filter("column_name = 'district'").select(
        "label", "code"
    )
    assert to_sorted_tuples(district_codes_df) == [
        (f"D{i:02d}", i) for i in range(len(days))
    ]
