"""Community detection for accounts that mostly transact with each other.

Implements the Louvain method (Blondel et al., 2008) with synchronous moves. Each account moves to
the neighbouring community with the highest modularity gain. Communities are then contracted into
the nodes of a smaller graph, and the process repeats. A final refinement pass moves individual
accounts to correct early merges. Modularity discounts edges to high-degree accounts, so a large
merchant does not collapse the whole network into one community.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.labels import is_labelled_fraud
from tallyguard.functions.numbers import percentage
from tallyguard.graph.links import symmetrize_edges, compose_groupings, relabel_edges
from tallyguard.graph.moves import move_nodes
from tallyguard.operators.lookup import lookup_join
from tallyguard.operators.star import get_all_accounts, assign_account_keys
from tallyguard.sources.scratch import materialize, scratch_space


def account_communities(log: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Assign each account to one community and attach that community's statistics.

    ``community_id`` is the community's lowest account id. ``community_payments`` counts payments
    with at least one endpoint in it; ``internal_share`` is the fraction of those with no external
    endpoint, and ``fraud_rate`` is the percentage labelled as fraud.

    Args:
        min_gain: Convergence threshold. Node moves and graph contraction stop once the
            modularity gain falls below this value.
    """
    if not 0 < min_gain <= 1:
        raise ValueError("Communities need a least gain from above 0 to 1")
    endpoint_cols = ["nameorig", "namedest"]
    with scratch_space(log.sparkSession, "communities") as scratch:
        # Integer keys are cheaper to shuffle than ids, and their hash order breaks ties without bias.
        accounts = scratch.keep(
            assign_account_keys(get_all_accounts(log).select("account_id").dropna())
        )
        # A payment with one null account id becomes a self-loop on the other account.
        payments = log.dropna(how="all", subset=endpoint_cols).select(
            F.coalesce(*endpoint_cols).alias("node"),
            F.coalesce(*reversed(endpoint_cols)).alias("other"),
            is_labelled_fraud().alias("is_fraud"),
        )
        pair_counts, total = scratch.keep_measured(
            payments.groupBy("node", "other").agg(
                F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds")
            ),
            F.sum("payments"),
        )
        edges = scratch.keep(
            _contract_graph(pair_counts, accounts.toDF("node", "group"))
        )
        levels, level_edges, modularity, gain = [], edges, -1.0, 1.0
        while gain >= min_gain:
            grouping = move_nodes(level_edges, total, min_gain, scratch)
            contracted = scratch.keep(_contract_graph(level_edges, grouping))
            gain = _modularity(contracted, total) - modularity
            if gain > 0:
                levels.append(grouping)
                level_edges, modularity = contracted, modularity + gain
        members = move_nodes(
            edges, total, min_gain, scratch, compose_groupings(levels, scratch)
        )
        account_groups = accounts.join(
            members.withColumnRenamed("node", "account_key"), "account_key"
        )
        account_groups = scratch.keep(
            account_groups.select(F.col("account_id").alias("node"), "group")
        )
        return materialize(
            _add_community_stats(account_groups, _contract_graph(edges, members)),
            "account-communities",
        )


def _contract_graph(edges: DataFrame, grouping: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("payments", "frauds"))
    return relabel_edges(edges, grouping).groupBy("node", "other").agg(*sums)


def _internal_payments() -> Column:
    return F.when(F.col("node") == F.col("other"), F.col("payments")).otherwise(0)


def _modularity(edges: DataFrame, total_weight: int) -> float:
    """Compute modularity from a contracted graph with one node per community."""
    total_degree = 2.0 * F.lit(total_weight)
    excess = (
        F.sum(_internal_payments()) / total_degree
        - (F.sum("payments") / total_degree) ** 2
    )
    by_node = symmetrize_edges(edges).groupBy("node").agg(excess.alias("excess"))
    return by_node.agg(F.sum("excess")).first()[0] or 0.0


def _add_community_stats(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Join community statistics onto each member. The nodes of ``edges`` are communities."""
    endpoint_group = F.explode(F.array_distinct(F.array("node", "other")))
    payment_stats = (
        edges.withColumn("group", endpoint_group)
        .groupBy("group")
        .agg(
            F.sum("payments").alias("community_payments"),
            (F.sum(_internal_payments()) / F.sum("payments")).alias("internal_share"),
            F.sum("frauds").alias("fraud_count"),
            percentage(F.sum("frauds"), F.sum("payments")).alias("fraud_rate"),
        )
    )
    sizes = members.groupBy("group").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    enriched = lookup_join(
        members, sizes.join(payment_stats, "group"), "group", salt_by="node"
    )
    return enriched.drop("group").withColumnRenamed("node", "account_id")
