"""Calendar arithmetic on ``step``, the hour counter of the payment log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyguard.functions.numbers import as_column

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def hour_of_day(step: Column | str) -> Column:
    """Return the hour of day (0 to 23), including for negative steps."""
    return F.pmod(as_column(step), F.lit(HOURS_PER_DAY))


def day_index(step: Column | str) -> Column:
    """Return the day index of a step; step -1 maps to day -1."""
    return F.floor(as_column(step) / HOURS_PER_DAY)


def week_index(day: Column | str) -> Column:
    """Return the week index of a day; day -1 maps to week -1."""
    return F.floor(as_column(day) / DAYS_PER_WEEK)
