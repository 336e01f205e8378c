"""Test graph algorithms against dense linear algebra references and graphs with known results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyguard import schemas
from tallyguard.graph import moves, tracing
from tallyguard.graph.communities import account_communities
from tallyguard.graph.pagerank import account_pagerank
from tallyguard.graph.rings import fraud_rings
from tallyguard.graph.tracing import trace_stolen_funds
from tallyguard.queries import inputs
from tests.events import capture_spark_events, sum_metric_by_stage
from tests.sample_data import make_df, make_payment, read_rows


def assert_pagerank_matches_reference(spark, log):
    pairs = {(row["nameorig"], row["namedest"]) for row in log}
    index = {
        account: n
        for n, account in enumerate(
            {account for pair in pairs for account in pair} - {None}
        )
    }
    size = len(index)
    adjacency = np.zeros((size, size))
    for payer, payee in pairs:
        if None not in (payer, payee) and payer != payee:
            adjacency[index[payer], index[payee]] = 1
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )
    actual = account_pagerank(make_df(spark, schemas.LOG_SCHEMA, log)).collect()
    assert {row.account_id: row[1:] for row in actual} == {
        account: (
            adjacency[n].sum(),
            adjacency[:, n].sum(),
            pytest.approx(ranks[n], rel=1e-3),
        )
        for account, n in index.items()
    }


def test_pagerank_on_sample_data(spark, small_dir):
    assert_pagerank_matches_reference(spark, read_rows(small_dir, "payment_log"))


def test_pagerank_with_cycles_and_a_hub(spark, awkward_dir, no_broadcast):
    isolated = [make_payment(1, "alone", None), make_payment(2, "itself", "itself")]
    assert_pagerank_matches_reference(
        spark, read_rows(awkward_dir, "payment_log") + isolated
    )


def test_long_chain_forms_single_fraud_ring(spark):
    chain = [make_payment(n, f"C{n:04}", f"C{n + 1:04}", isfraud=1) for n in range(500)]
    others = [
        make_payment(600, "X", "X", isfraud=1, amount=None),
        make_payment(601, "X", "C0000"),
    ]
    rings = fraud_rings(make_df(spark, schemas.LOG_SCHEMA, chain + others)).drop(
        "account_id"
    )
    assert sorted(rings.collect()) == [("C0000", 501, 500, 5000.0)] * 501 + [
        ("X", 1, 1, 0.0)
    ]


def test_tracing_follows_only_chronological_paths(spark):
    hours = [n // 3 for n in range(300)] + [5, 500]
    chain = [
        make_payment(n, f"C{n}", f"C{n + 1}", step=hour) for n, hour in enumerate(hours)
    ]
    chain[0]["isfraud"] = 1
    branches = [
        make_payment(1000 + n, f"C{n}", f"D{n}", step=50) for n in range(1, 300)
    ]
    actual = trace_stolen_funds(
        make_df(spark, schemas.LOG_SCHEMA, chain + branches)
    ).collect()
    expected_chain = [(f"C{n + 1}", n // 3, n == 0) for n in range(300)]
    expected_branches = [
        (f"D{n}", 50, False) for n in range(1, 300) if (n - 1) // 3 <= 50
    ]
    assert sorted(actual) == sorted(expected_chain + expected_branches)


def test_tracing_long_chain_with_hub_converges_in_few_iterations(spark, monkeypatch):
    chain = [
        make_payment(n, f"C{n}", f"C{n + 1}", step=n, isfraud=int(n == 0))
        for n in range(1000)
    ]
    to_hub = [
        make_payment(1000 + n, f"C{n}", "hub", step=4000 - n) for n in range(1, 1001)
    ]
    merge_calls, original_merge = [], tracing._merge
    monkeypatch.setattr(
        tracing, "_merge", lambda *dfs: merge_calls.append(1) or original_merge(*dfs)
    )
    log = make_df(
        spark,
        schemas.LOG_SCHEMA,
        [*chain, *to_hub, make_payment(9000, "hub", "out", step=3000)],
    )
    expected = [(f"C{n + 1}", n, n == 0) for n in range(1000)]
    expected += [("hub", 3000, False), ("out", 3000, False)]
    assert sorted(trace_stolen_funds(log).collect()) == sorted(expected)
    assert len(merge_calls) < 30


def test_communities_meet_modularity_threshold_on_sample_data(spark, medium_dir):
    log = inputs.payment_log(spark, medium_dir)
    community_by_account = dict(
        account_communities(log).select("account_id", "community_id").collect()
    )
    edges = log.select("nameorig", "namedest").dropna().collect()
    pairs = [
        (community_by_account[payer], community_by_account[payee])
        for payer, payee in edges
    ]
    volumes = Counter(community_id for pair in pairs for community_id in pair)
    expected_internal_share = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert np.mean([src == dst for src, dst in pairs]) - expected_internal_share >= 0.49


def test_community_iterations_do_not_shuffle_every_edge(spark, tmp_path):
    rng = random.Random(3)
    groups = [rng.randrange(10) for _ in range(3000)]
    pairs = [[f"C{group}-{rng.randrange(30)}" for _ in range(2)] for group in groups]
    log = make_df(
        spark,
        schemas.LOG_SCHEMA,
        [make_payment(n, *pair) for n, pair in enumerate(pairs)],
    )
    with capture_spark_events(spark, tmp_path / "events") as events:
        communities = account_communities(log)
    assert {row.community_size for row in communities.collect()} == {30}
    assert sum(
        sum_metric_by_stage(events, "shuffle.write.recordsWritten").values()
    ) < 3 * len(pairs)


def test_communities_are_independent_of_block_size_and_hub_splitting(
    spark, monkeypatch
):
    pairs = [(f"C{n}", f"C{n - n % 10}") for n in range(60)] + [
        (f"C{n}", "M") for n in range(60)
    ]
    log = make_df(
        spark,
        schemas.LOG_SCHEMA,
        [make_payment(n, *pair) for n, pair in enumerate(pairs)],
    )
    expected = sorted(account_communities(log).collect())
    monkeypatch.setattr(moves, "MOST_BLOCK_EDGES", 59)
    assert sorted(account_communities(log).collect()) == expected


def test_recovers_planted_communities_with_shared_merchant(spark):
    rng = random.Random(2)
    pairs = [
        (f"{group}{rng.randrange(12)}", f"{group}{rng.randrange(12)}")
        for group in "ABCD"
        for _ in range(150)
    ]
    pairs += [(f"{group}{n}", "M") for group in "ABCD" for n in range(12)] + [
        ("Z", None)
    ]
    log = [
        make_payment(n, *pair, isfraud=int(pair[0] == "A0"))
        for n, pair in enumerate(pairs)
    ]
    members, metrics = defaultdict(set), {}
    for row in account_communities(make_df(spark, schemas.LOG_SCHEMA, log)).collect():
        members[row.community_id].add(row.account_id)
        metrics[row.community_id] = row[1:]
    groups = sorted(
        "".join({account[0] for account in accounts - {"M"}})
        for accounts in members.values()
    )
    assert groups == ["A", "B", "C", "D", "Z"]
    for community_id, accounts in members.items():
        incident_edges = [set(pair) - {None} for pair in pairs if accounts & set(pair)]
        fraud_count = sum(pair[0] == "A0" for pair in pairs if accounts & set(pair))
        total = len(incident_edges)
        internal = sum(endpoints <= accounts for endpoints in incident_edges)
        expected = (
            min(accounts),
            len(accounts),
            total,
            internal / total,
            fraud_count,
            fraud_count / total * 100,
        )
        assert metrics[community_id] == pytest.approx(expected)


@pytest.mark.parametrize(
    "analysis", [account_pagerank, fraud_rings, trace_stolen_funds, account_communities]
)
def test_returns_empty_result_when_all_accounts_are_null(spark, analysis):
    assert analysis(
        make_df(spark, schemas.LOG_SCHEMA, [make_payment(1, None, None, isfraud=1)])
    ).isEmpty()
