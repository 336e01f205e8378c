"""Helpers for building DataFrames from explicitly defined records."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns, converting plain Python values to literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row per record and one column per field, for use in ``select``."""
    return F.inline(F.array(*records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
