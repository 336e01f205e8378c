"""Shared helpers for algorithms that contract an undirected graph.

An edge is a ``node, other`` row. A grouping is a ``node, group`` table with one row per node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.lookup import KeyDistribution, lookup_join
from tallyguard.sources.scratch import ScratchSpace


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, preserving its other columns."""
    node, other = F.col("node"), F.col("other")
    endpoints = explode_records(
        [make_struct(node=node, other=other), make_struct(node=other, other=node)]
    )
    return edges.select(endpoints, *edges.drop("node", "other").columns)


def merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    node, neighbour = (
        make_struct(priority=F.xxhash64(col, F.lit(seed)), name=F.col(col))
        for col in ("node", "other")
    )
    representative = F.min(F.least(node, neighbour))["name"].alias("group")
    return symmetrize_edges(edges).groupBy("node").agg(representative)


def relabel_edges(edges: DataFrame, grouping: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their group ids, with the lower id as ``node``."""
    distribution = KeyDistribution(edges)
    for key, salt_col in (("node", "other"), ("other", "node")):
        groups = grouping.select(
            F.col("node").alias(key), F.col("group").alias(f"{key}_group")
        )
        edges = lookup_join(
            edges, groups, key, salt_by=salt_col, how="inner", spread=distribution
        )
    groups = ["node_group", "other_group"]
    return edges.withColumns(
        {"node": F.least(*groups), "other": F.greatest(*groups)}
    ).drop(*groups)


def compose_groupings(
    groupings: Sequence[DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Map each node of the first grouping to its final group in a hierarchy of groupings.

    Joins run from the smallest table to the largest, so the full node set is joined only once.
    """
    result = groupings[-1].select("node", "group")
    for grouping in reversed(groupings[:-1]):
        final_groups = result.select(
            F.col("node").alias("group"), F.col("group").alias("final")
        )
        joined = lookup_join(grouping, final_groups, "group", salt_by="node")
        result = scratch.keep(
            joined.select("node", F.coalesce("final", "group").alias("group"))
        )
    return result
