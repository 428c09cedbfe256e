"""Numeric validation, parsing and safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from drillframe.functions.text import is_full_match

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?\d++)?"


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Supports Parquet predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark evaluate `value` only once.
    return F.nanvl(value * 0.0 + value, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing a sign, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``Infinity``, hexadecimal and suffixes such as ``1d``.
    """
    return finite_or_null(
        F.when(is_full_match(text, f" *{NUMBER_PATTERN} *"), text.try_cast("double"))
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits, returning null if the value overflows ``data_type``."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal with no exponent, rounding half away from zero."""
    return F.when(is_full_match(text, DECIMAL_PATTERN), text.try_cast(data_type))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a null operand or a zero denominator."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column) -> Column:
    """Return the group sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_constant(value: Column | str) -> Column:
    """Check whether a group has exactly one distinct non-null value."""
    return F.coalesce(F.min(value) == F.max(value), F.lit(False))


def steady_mean(value: Column | str) -> Column:
    """Return the group mean, with no floating-point error when all values are equal."""
    return F.when(is_constant(value), F.min(value)).otherwise(F.avg(value))


def steady_variance(value: Column | str) -> Column:
    """Return the group sample variance: exactly 0 for equal values, null for fewer than two.

    Merging partial aggregates across tasks would otherwise introduce floating-point error.
    """
    return F.when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        F.var_samp(value)
    )
