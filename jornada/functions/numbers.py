"""Numeric parsing of raw strings, range checks and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    isnan,
    lit,
    nanvl,
    regexp_like,
    translate,
    trim,
    try_divide,
    when,
)

_PLAIN_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
_NUMBER = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark's aggregates skip null but not NaN, and NaN sorts above every number."""
    return nanvl(value, lit(None))


def is_plain_decimal(text: Column | str) -> Column:
    """Match digits with an optional sign, decimal point and surrounding spaces; reject '1e3', '12,5' and 'NaN'."""
    return regexp_like(text, lit(_PLAIN_DECIMAL))


def parse_decimal(text: Column | str, data_type: str = "double") -> Column:
    """Parse a plain decimal string, returning null for any other input."""
    return when(is_plain_decimal(text), trim(text).try_cast(data_type))


def parse_number(text: Column | str) -> Column:
    """Parse a finite number, including scientific notation such as '1.5E7', returning null for any other input."""
    value = when(regexp_like(text, lit(_NUMBER)), trim(text).try_cast("double"))
    return when(F.abs(value) < math.inf, value)


def parse_rounded(text: Column | str, scale: int) -> Column:
    """Parse a plain decimal and round half up before casting to double, so that '2.675' becomes 2.68."""
    return parse_decimal(text, f"decimal(38,{scale})").cast("double")


def parse_nearest_whole(text: Column | str) -> Column:
    """Parse a plain decimal and round it to the nearest integer, with ties to even."""
    return bround(parse_decimal(text, _EXACT_DECIMAL_TYPE)).try_cast("bigint")


def parse_whole_part(text: Column | str) -> Column:
    """Parse a plain decimal and truncate it toward zero."""
    return parse_decimal(text, _EXACT_DECIMAL_TYPE).try_cast("bigint")


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse a number with a comma or point as its decimal separator, returning null if invalid."""
    return parse_decimal(translate(text, ",", "."))


def null_if_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return when(value.between(*bounds), value)


def is_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether a value is outside the bounds. Null and NaN are treated as missing and return false."""
    return value.isNotNull() & ~isnan(value) & ~value.between(*bounds)


def clip(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return try_divide(part, total) * 100


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point error in a sum or mean, so that ties do not depend on summation order."""
    return F.round(value, 10)
