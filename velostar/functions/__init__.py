"""Column expressions shared by the operators."""

from velostar.functions.nulls import NULL_TOKENS, clean_double, clean_text, is_missing
from velostar.functions.timestamps import (
    duration_micros,
    micros_to_minutes,
    parse_wallclock,
)
from velostar.functions.calendar import (
    date_sk,
    day_name,
    iso_year,
    weekday_label,
    weekday_monday0,
)
from velostar.functions.measures import (
    RAIN_DRY,
    RAIN_HEAVY,
    RAIN_LIGHT,
    haversine_km,
    ratio_half_up,
    hundredths_to_decimal,
    rain_class,
)

__all__ = [
    "NULL_TOKENS",
    "clean_double",
    "clean_text",
    "is_missing",
    "duration_micros",
    "micros_to_minutes",
    "parse_wallclock",
    "date_sk",
    "day_name",
    "iso_year",
    "weekday_label",
    "weekday_monday0",
    "RAIN_DRY",
    "RAIN_HEAVY",
    "RAIN_LIGHT",
    "haversine_km",
    "ratio_half_up",
    "hundredths_to_decimal",
    "rain_class",
]
