"""Sums, rounding and ratios of monetary amounts. NaN and infinity are treated as missing."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyguard.functions.numbers import as_column, finite_or_null

# Below this limit, every whole-cent amount maps to a distinct double.
_DISTINCT_CENTS_LIMIT = 1e13
# Amounts below this limit sum exactly to 12 decimal places. Totals can be 1e10 times larger.
_DECIMAL_LIMIT = 1e16
_DECIMAL_TYPE = "decimal(38,12)"


def split_amount(amount: Column | str) -> tuple[Column, Column]:
    """Split an amount into its decimal representation and a double residual that does not fit.

    Sums of the decimal part are exact, so they do not depend on partitioning or batch order.
    """
    amount = as_column(amount)
    cents = F.rint(amount * 100)
    # Convert whole cents arithmetically, which is much faster than the string-based decimal cast.
    is_cents = (F.abs(amount) < _DISTINCT_CENTS_LIMIT) & (cents / 100 == amount)
    from_cents = (cents.cast("long").cast("decimal(15,0)") * F.expr("0.01")).cast(
        _DECIMAL_TYPE
    )
    from_cast = F.when(F.abs(amount) < _DECIMAL_LIMIT, amount.cast(_DECIMAL_TYPE))
    residual = finite_or_null(amount) - F.coalesce(from_cast.cast("double"), F.lit(0.0))
    return F.when(is_cents, from_cents).otherwise(from_cast), F.when(
        ~is_cents, residual
    )


def sum_amount_parts(
    exact: Column | str, residual: Column | str, over: WindowSpec | None = None
) -> Column:
    """Sum the parts from :func:`split_amount`, or their partial sums, as a double; 0 if empty."""
    sums = (
        F.sum(part) if over is None else F.sum(part).over(over)
        for part in (exact, residual)
    )
    exact_sum, residual_sum = (
        F.coalesce(total.cast("double"), F.lit(0.0)) for total in sums
    )
    return exact_sum + residual_sum


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the finite amounts, returning 0 if there are none."""
    return sum_amount_parts(*split_amount(amount), over)


def round_to_cents(amount: Column | str) -> Column:
    """Round to the nearest cent. Whole-cent amounts bypass decimal rounding."""
    amount = finite_or_null(amount)
    return F.when(F.rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )


def amount_vs_avg(amount: Column | str, average: Column | str) -> Column:
    """Return the ratio to the sender's average, ``amount / (average + 1)``, or 0 if undefined."""
    return F.coalesce(
        finite_or_null(F.try_divide(amount, as_column(average) + 1)), F.lit(0.0)
    )
