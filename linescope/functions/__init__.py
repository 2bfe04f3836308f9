"""Shared column expressions."""

from linescope.functions.columns import (
    band_overlap, clamp_unit, commute_hour, fixed_digits, great_circle_km, hour_in, is_weekday,
    iso_weekday, leading_hour, pad_left, parse_amount, parse_day, sorted_set, squared_degrees, word_list,
)

__all__ = [
    "band_overlap", "clamp_unit", "commute_hour", "fixed_digits", "great_circle_km", "hour_in", "is_weekday",
    "iso_weekday", "leading_hour", "pad_left", "parse_amount", "parse_day", "sorted_set", "squared_degrees",
    "word_list",
]
