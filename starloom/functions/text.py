"""Cleaning and casting of codes and text, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A user id in the log is decimal digits; anything else is not a user.
DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: Column | str) -> Column:
    """Text made only of decimal digits as an int; NULL when empty, junk or out of range."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def is_digits_or_empty(c: Column | str) -> Column:
    """True for '' or all-digit text: the user ids a typed staging table accepts."""
    c = _col(c)
    return (c == "") | c.rlike(DIGITS)


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """A number (or numeric text) with the fraction dropped; NULL when it is not a number."""
    return _col(c).try_cast("double").try_cast(dtype)


def code_to_int(c: Column | str) -> Column:
    """A code list's text code as int, surrounding spaces ignored; NULL if not whole."""
    return F.trim(_col(c)).try_cast("int")


def strip_leading_zeros(c: Column | str) -> Column:
    """'0070' gives '70' and '000' gives ''; NULL and '' give '0'."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit("0")).otherwise(F.regexp_replace(c, r"^0+", ""))


def unpad_code(c: Column | str) -> Column:
    """Leading '0' characters removed; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"^0+", "")


def split_coordinates(c: Column | str) -> tuple[Column, Column]:
    """'a, b' into two doubles: the text before the first comma and the text after it.

    Spaces are ignored; a part that is missing or not a number gives NULL.
    """
    c = _col(c)
    has_comma = F.instr(c, ",") > 0
    first = F.trim(F.substring_index(c, ",", 1)).try_cast("double")
    rest = F.when(has_comma, F.trim(F.regexp_extract(c, r"^[^,]*,(.*)$", 1)).try_cast("double"))
    return first, rest


def contains_none_of(c: Column | str, markers: list[str]) -> Column:
    """True when the text holds none of the markers (case-sensitive); NULL text is false."""
    c = _col(c)
    cond = c.isNotNull()
    for marker in markers:
        cond = cond & ~c.contains(marker)
    return cond


def to_whole_decimal(c: Column | str, rounding: bool = False) -> Column:
    """A fractional number into decimal(18,0): truncated toward zero (as a bulk load into a
    whole-number column does), or with ``rounding`` rounded half away from zero (as a direct
    cast does)."""
    if rounding:
        return _col(c).try_cast("decimal(38,6)").try_cast("decimal(18,0)")
    return _col(c).try_cast("long").try_cast("decimal(18,0)")


def whole_seconds(c: Column | str) -> Column:
    """Seconds truncated toward zero to a whole number."""
    return _col(c).try_cast("long")
