"""Strict number parsing and safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Capture groups: integer digits, fractional digits and exponent.
_DECIMAL = r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for a zero denominator or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null for a zero denominator or null input."""
    return F.try_divide(numerator, denominator) * 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def parse_amount(text: Column | str) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces.

    Anything else returns null, including forms a plain cast accepts, such as ``1d`` or ``0x1p3``.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column | str, data_type: DataType) -> Column:
    """Parse a plain integer as ``data_type``, returning null if malformed or out of range."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def is_whole_cents(text: Column | str) -> Column:
    """Check whether a decimal string is a multiple of 0.01, based on its literal digits."""
    integer, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(integer, fraction), F.lit("0")))
    scale = (
        num_digits
        - F.length(integer)
        - F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    return (num_digits == 0) | (scale <= 2)
