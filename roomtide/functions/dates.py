"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    explode,
    floor,
    last_day,
    lit,
    make_date,
    nullif,
    sequence,
    unix_micros,
    weekday,
    when,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Public holidays observed by the hotel group, as (month, day). Easter is approximated as 10 and 11 April.
HOLIDAYS = (
    (1, 1),
    (4, 10),
    (4, 11),
    (4, 25),
    (5, 1),
    (6, 10),
    (8, 15),
    (10, 5),
    (11, 1),
    (12, 1),
    (12, 8),
    (12, 25),
)

_MICROS_PER_DAY = 86_400_000_000


def date_from_parts(year: Column, month_name: Column, day: Column) -> Column:
    """Build a date from a year in 1900..2100, an exact English month name and a day. Return null if invalid."""
    month = nullif(array_position(lit(list(MONTH_NAMES)), month_name), lit(0)).cast(
        "int"
    )
    month_start = make_date(when(year.between(1900, 2100), year), month, lit(1))
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(
        floor(unix_micros(instant) / _MICROS_PER_DAY).cast("int")
    )


def is_holiday(day: Column) -> Column:
    return (F.month(day) * 100 + dayofmonth(day)).isin(
        [month * 100 + day_of_month for month, day_of_month in HOLIDAYS]
    )
