"""Test that approximate aggregations stay within their error bounds."""

import pytest

from tallyguard.operators.sketches import PERCENTILES
from tallyguard.queries import estimates
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_accounts_are_within_three_percent(spark, data_dir):
    _, exact_rows = run_sql(estimates.EXACT_ACTIVE_ACCOUNTS_SQL, data_dir)
    rows = estimates.approx_active_accounts(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in rows} == {
        row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact_rows
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    _, groups = run_sql(estimates.SORTED_AMOUNTS_SQL, data_dir)
    amounts_by_group = {row[:2]: row[2] for row in groups}
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_group) * len(PERCENTILES)
    for row in rows:
        ranks = [
            n
            for n, amount in enumerate(amounts_by_group[row[:2]], 1)
            if amount == row.amount
        ]
        assert row.n == len(amounts_by_group[row[:2]])
        assert (
            min(abs(rank - row.pct / 100 * row.n) for rank in ranks)
            <= 0.001 * row.n + 1
        )
