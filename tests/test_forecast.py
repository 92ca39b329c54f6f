"""Tests that forecast training caches the day pairs so repeated reads do not recompute them."""

from datetime import date

from rainledger import schemas
from rainledger.models import forecast
from tests.records import make_daily_row, make_date_range, add_row_numbers


def test_day_pairs_are_cached_during_fit(table, tmp_path, monkeypatch):
    # Synthetic test data.
    records = [
        make_daily_row("A", day, humidity=60.0, dew_point=12.0)
        for day in make_date_range(date(2020, 1, 1), 5)
    ]
    fit_calls = []

    def fake_fit(train_df, *_):
        fit_calls.append((train_df, train_df.storageLevel.useMemory, train_df.count()))

    monkeypatch.setattr(forecast, "fit_ensemble", fake_fit)
    daily_df = table("daily", schemas.DAILY_ENRICHED, add_row_numbers(records)).read()
    forecast.ForecastModel.train(
        daily_df, str(tmp_path / "model"), before=date(2021, 1, 1)
    )
    [(train_df, was_cached, n_pairs)] = fit_calls
    assert (was_cached, n_pairs, train_df.storageLevel.useMemory) == (True, 4, False)
