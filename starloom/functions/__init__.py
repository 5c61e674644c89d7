"""Column -> Column helpers. All are built-in Spark expressions, so they stay in codegen."""

from starloom.functions.keys import play_hash_key
from starloom.functions.text import (
    code_to_int, contains_none_of, digits_to_int, is_digits_or_empty, split_coordinates,
    strip_leading_zeros, to_whole_decimal, unpad_code, whole_number, whole_seconds,
)
from starloom.functions.time import (
    OPEN_END_DATE, date_key, date_parts, epoch_millis_to_second, epoch_millis_to_ts, in_months,
    parse_date, register_days_to_date, time_of_day, time_parts, truncating_div,
    weekday_monday_zero, weekday_sunday_one, weekday_sunday_zero,
)

__all__ = [
    "OPEN_END_DATE", "code_to_int", "contains_none_of", "date_key", "date_parts",
    "digits_to_int", "epoch_millis_to_second", "epoch_millis_to_ts", "in_months", "is_digits_or_empty",
    "parse_date", "play_hash_key", "register_days_to_date", "split_coordinates",
    "strip_leading_zeros", "time_of_day", "time_parts", "to_whole_decimal", "truncating_div",
    "unpad_code", "weekday_monday_zero", "weekday_sunday_one", "weekday_sunday_zero",
    "whole_number", "whole_seconds",
]
