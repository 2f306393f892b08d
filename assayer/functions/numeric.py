"""Column expressions for validating, parsing and formatting numbers, with handling for nulls, NaN and infinities."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    startswith,
    when,
)

# A decimal with optional sign and exponent. Stricter than Spark's cast, which accepts padding, "1d", "NaN" and hex.
NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
# Fast path for the common case: short decimals cannot overflow, so they are parsed only once.
_SHORT_DECIMAL = r"\A[0-9.]{1,20}+\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. Spark orders NaN above infinity, so one check covers both."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def total(values: Iterable[Column]) -> Column:
    return reduce(operator.add, values)


def all_finite(columns: Iterable[str]) -> Column:
    return all_of(is_finite(column) for column in columns)


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def or_default(value: Column | str, default: object) -> Column:
    return coalesce(value, lit(default))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(_SHORT_DECIMAL), number).when(
        text.rlike(NUMBER_PATTERN), finite_or_null(number)
    )


def whole_number(value: Column) -> Column:
    """Cast the value to int if the cast is lossless, otherwise return null."""
    truncated = value.try_cast("int")
    return when(truncated == value, truncated)


def four_decimals(value: Column) -> Column:
    """Format a finite value to four decimal places, matching C and Python rounding.

    Spark rounds the shortest decimal representation, so it rounds 0.35985 up even though the double is just below
    the midpoint. Splitting the value into high and low parts (Dekker 1971) gives its exact distance from the midpoint.
    """
    integer_part = F.abs(value) - F.abs(value) % 1
    fraction = F.abs(value) - integer_part
    scaled = fraction * (2**27 + 1)
    high_part = scaled - (scaled - fraction)
    truncated = floor(fraction * 1e4)
    midpoint_offset = (high_part * 1e4 - (truncated + 0.5)) + (
        fraction - high_part
    ) * 1e4
    round_up = (midpoint_offset > 0) | ((midpoint_offset == 0) & (truncated % 2 == 1))
    rounded = truncated + round_up.cast("int")
    sign = when(startswith(value.cast("string"), lit("-")), "-").otherwise("")
    formatted = format_string(
        "%s%d.%04d",
        sign,
        integer_part.try_cast("bigint") + floor(rounded / 10_000),
        rounded % 10_000,
    )
    return when(integer_part < 2.0**62, formatted).otherwise(
        format_string("%.4f", value)
    )
