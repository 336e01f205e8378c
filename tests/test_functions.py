"""Test column expressions on edge-case inputs."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions import hours, labels, money, numbers
from tests.sample_data import make_df


def assert_column_results(spark, data_type, column_fn, cases):
    df = make_df(spark, schemas.struct(x=data_type), [(value,) for value in cases])
    assert [row[0] for row in df.select(column_fn("x")).collect()] == list(
        cases.values()
    )


def test_parse_amount(spark):
    valid = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "1.5E-1": 0.15,
    }
    invalid = [
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1,5",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1\n",
        "\t1",
        "１",
    ]
    assert_column_results(
        spark,
        schemas.STRING,
        numbers.parse_amount,
        {**valid, **dict.fromkeys([*invalid, None])},
    )


def test_parse_integer(spark):
    cases = {
        "7": 7,
        " -7 ": -7,
        "+07": 7,
        "7.0": None,
        "1e1": None,
        "2147483648": None,
        "": None,
    }
    assert_column_results(
        spark, schemas.STRING, lambda x: numbers.parse_integer(x, schemas.INT), cases
    )


def test_is_whole_cents_uses_exact_decimal_digits(spark):
    whole_cents = [
        "0",
        "19.99",
        "12.500",
        "1e3",
        "100e-4",
        "0e-9",
        "1.2345e2",
        "1e400",
        ".10",
    ]
    fractional_cents = [
        "19.999",
        "1e-3",
        "19.990000000000000000001",
        "1.23456e2",
        "1e-400",
    ]
    cases = {
        **dict.fromkeys(whole_cents, True),
        **dict.fromkeys(fractional_cents, False),
    }
    assert_column_results(spark, schemas.STRING, numbers.is_whole_cents, cases)


def test_hour_of_day_and_day_index_handle_negative_steps(spark):
    assert_column_results(
        spark, schemas.LONG, hours.hour_of_day, {1: 1, 24: 0, -1: 23, None: None}
    )
    assert_column_results(
        spark, schemas.LONG, hours.day_index, {23: 0, 24: 1, -1: -1, -24: -1, -25: -2}
    )


def test_class_threshold_is_exclusive_and_risk_percent_rounds_half_up(spark):
    assert_column_results(
        spark,
        schemas.DOUBLE,
        labels.predicted_class,
        {0.5: 0, 0.5000001: 1, None: None},
    )
    assert_column_results(
        spark,
        schemas.DOUBLE,
        labels.risk_percent,
        {0.12345: 12.35, 0.01005: 1.01, 1.0: 100.0},
    )


def test_ratio_is_zero_where_undefined(spark):
    cases = {3.0: 2.0, -1.0: 0.0, None: 0.0, math.nan: 0.0}
    assert_column_results(
        spark, schemas.DOUBLE, lambda x: money.amount_vs_avg(F.lit(8.0), x), cases
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    amounts = [Decimal(rng.randrange(10**11)) / 100 for _ in range(5000)]
    df = make_df(
        spark, schemas.struct(x=schemas.DOUBLE), [(float(a),) for a in amounts]
    )
    assert df.repartition(partitions).agg(money.money_sum("x")).first()[0] == float(
        sum(amounts)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_preserves_cent_precision_in_large_totals(spark, partitions):
    df = make_df(
        spark, schemas.struct(x=schemas.DOUBLE), [(5e13,)] * 2 + [(0.01,)] * 1000
    )
    assert (
        df.repartition(partitions).agg(money.money_sum("x")).first()[0]
        == 100_000_000_000_010
    )


@pytest.mark.parametrize(
    "amounts, total",
    [([0.001, 0.002], 0.003), ([1e307, 1.0], 1e307), ([math.inf, math.nan], 0.0)],
)
def test_money_sum_handles_extreme_and_non_finite_amounts(spark, amounts, total):
    df = make_df(
        spark, schemas.struct(x=schemas.DOUBLE), [(amount,) for amount in amounts]
    )
    assert df.agg(money.money_sum("x")).first()[0] == pytest.approx(total)
