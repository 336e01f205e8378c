"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{source}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, query: str, data_dir: str, check_all_columns: bool = True
) -> None:
    """Compare rows, ignoring order. Extra columns are ignored if ``check_all_columns`` is false."""
    columns, expected = run_sql(query, data_dir)
    if check_all_columns:
        assert sorted(actual_df.columns) == sorted(columns)
    assert_same_rows(actual_df.select(*columns).collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(wanted) and actual == wanted


def compute_roc_auc(labelled_scores: Iterable[tuple[int | None, float]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked fraud/non-fraud pairs (ties count half)."""
    rows = list(labelled_scores)
    negatives, positives = (
        np.array([score for label, score in rows if label == c]) for c in (0, 1)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
