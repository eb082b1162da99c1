"""Column expressions used across the library; all are JVM-side built-ins."""

from staylake.functions.calendar import (
    date_key,
    date_of_key,
    day_name,
    day_of_week,
    iso_week,
    iso_week_year,
    is_weekend,
    month_name,
    utc_day,
)
from staylake.functions.parsing import (
    availability_or_booked,
    available_flag,
    blank_to_null,
    booked_flag,
    is_valid_money,
    parse_day,
    fit_price,
    parse_money,
)

__all__ = [
    "availability_or_booked",
    "available_flag",
    "blank_to_null",
    "booked_flag",
    "date_key",
    "date_of_key",
    "day_name",
    "day_of_week",
    "iso_week",
    "iso_week_year",
    "is_valid_money",
    "is_weekend",
    "month_name",
    "parse_day",
    "fit_price",
    "parse_money",
    "utc_day",
]
