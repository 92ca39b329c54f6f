"""Column expressions for local dates, months and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four seasons of the monsoon year and their months.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-Monsoon": (10, 11),
}

_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def local_minute(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm` as a `timestamp_ntz`, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def local_date(moment: Column | str) -> Column:
    """Return the station-local date of a `timestamp_ntz` or its string representation."""
    return F.to_date(moment)


def hour_number(moment: Column | str) -> Column:
    """Return whole hours since 1970-01-01 in station-local time, unaffected by daylight saving."""
    return F.unix_date(local_date(moment)).cast("long") * 24 + F.hour(moment)


def month_name(day: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(day, "MMMM")


def season_of(day: Column | str) -> Column:
    """Return the season that the date falls in."""
    month = F.month(day)
    return F.coalesce(
        *[
            F.when(month.isin(*months), season)
            for season, months in SEASON_MONTHS.items()
        ]
    )


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return the numeric date parts, keyed by column name."""
    return {
        "year": F.year(day),
        "month_num": F.month(day),
        "day": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
    }
