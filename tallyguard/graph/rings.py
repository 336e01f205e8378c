"""Fraud rings: the connected components of the fraudulent payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.labels import is_labelled_fraud
from tallyguard.functions.money import money_sum
from tallyguard.graph.links import compose_groupings, merge_neighbours, relabel_edges
from tallyguard.operators.lookup import lookup_join
from tallyguard.sources.scratch import ScratchSpace, materialize, scratch_space


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each node in the edge list ``node, other`` with its component id, as ``group``.

    Every node merges into its neighbour, or itself, with the lowest hash, and the edges are
    contracted accordingly. Reseeding the hash removes a constant fraction of the nodes per
    iteration, so even a long chain takes O(log n) iterations. This is the randomised contraction
    of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    node_mappings, edges_remaining = [], True
    while edges_remaining:
        node_mappings.append(
            scratch.keep(merge_neighbours(edges, seed=len(node_mappings)))
        )
        contracted = relabel_edges(edges, node_mappings[-1]).filter(
            F.col("node") != F.col("other")
        )
        edges, edges_remaining = scratch.keep_measured(
            contracted.distinct(), F.count("*")
        )
    return compose_groupings(node_mappings, scratch)


def fraud_rings(log: DataFrame) -> DataFrame:
    """Return each account involved in fraud with its ring's id, size, payment count and volume.

    The ring id is the lowest account id in the ring.
    """
    with scratch_space(log.sparkSession, "rings") as scratch:
        edges = scratch.keep(
            log.filter(is_labelled_fraud())
            .dropna(subset=["nameorig", "namedest"])
            .groupBy(F.col("nameorig").alias("node"), F.col("namedest").alias("other"))
            .agg(F.count("*").alias("payments"), money_sum("amount").alias("volume"))
        )
        members = connected_components(edges.select("node", "other"), scratch)
        sender_totals = edges.groupBy("node").agg(
            F.sum("payments").alias("payments"), money_sum("volume").alias("volume")
        )
        ring_stats = (
            members.join(sender_totals, "node", "left")
            .groupBy("group")
            .agg(
                F.min("node").alias("ring_id"),
                F.count("*").alias("ring_size"),
                F.sum("payments").alias("ring_payments"),
                money_sum("volume").alias("ring_volume"),
            )
        )
        enriched = lookup_join(members, ring_stats, "group", salt_by="node").drop(
            "group"
        )
        return materialize(
            enriched.withColumnRenamed("node", "account_id"), "fraud-rings"
        )
