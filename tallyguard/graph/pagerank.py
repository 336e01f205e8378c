"""PageRank of accounts in the payment network.

The ranks are proportional to the weights ``w = 1 + damping * (contributions from payers)``, so
dangling nodes need no special handling. Only relay accounts, which have both incoming and outgoing
edges, are iterated: sources contribute once before the loop and sinks are computed once after it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.lookup import KeyDistribution, lookup_join
from tallyguard.sources.scratch import ScratchSpace, materialize, scratch_space

# Number of iterations between checkpoints.
_HOPS_PER_PASS = 5


def account_pagerank(
    log: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each account's degrees and ``pagerank``, with relative error within ``tolerance``.

    The graph is unweighted, with one edge per distinct sender-recipient pair and no self-loops.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank needs a damping from 0 to below 1 and a positive tolerance"
        )
    payer, payee = F.col("payer"), F.col("payee")
    with scratch_space(log.sparkSession, "pagerank") as scratch:
        pairs = log.select(
            F.col("nameorig").alias("payer"), F.col("namedest").alias("payee")
        )
        pairs = scratch.keep(pairs.distinct())
        accounts = scratch.keep(_compute_degrees(pairs))
        payers = accounts.filter(F.col("out_degree") > 0).select(
            F.col("account_id").alias("payer"),
            (damping / F.col("out_degree")).alias("portion"),
            (F.col("in_degree") > 0).alias("from_relay"),
        )
        edges = scratch.keep(
            lookup_join(pairs.filter(payer != payee), payers, "payer", salt_by="payee")
        )
        relays = payers.filter("from_relay").select(payer.alias("payee"))
        relay_in_edges = lookup_join(
            edges, relays, "payee", salt_by="payer", how="left_semi"
        )
        inflows = _propagate_inflows(scratch.keep(relay_in_edges), tolerance, scratch)
        contribution = F.col("portion") * (1 + F.coalesce("inflow", F.lit(0.0)))
        account_inflows = (
            lookup_join(edges, inflows, "payer", salt_by="payee")
            .groupBy(payee.alias("account_id"))
            .agg(F.sum(contribution).alias("inflow"))
        )
        weighted, total_weight = scratch.keep_measured(
            accounts.join(account_inflows, "account_id", "left").fillna(0.0, "inflow"),
            F.sum(1 + F.col("inflow")),
        )
        pagerank = (1 + F.col("inflow")) / F.lit(total_weight)
        return materialize(
            weighted.select(*accounts.columns, pagerank.alias("pagerank")), "ranks"
        )


def _compute_degrees(pairs: DataFrame) -> DataFrame:
    is_edge = F.coalesce(F.col("payer") != F.col("payee"), F.lit(False))
    endpoints = [
        make_struct(account_id=F.col("payer"), leaves=is_edge, arrives=False),
        make_struct(account_id=F.col("payee"), leaves=False, arrives=is_edge),
    ]
    return (
        pairs.select(explode_records(endpoints))
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if("leaves").alias("out_degree"),
            F.count_if("arrives").alias("in_degree"),
        )
    )


def _propagate_inflows(
    relay_in_edges: DataFrame, tolerance: float, scratch: ScratchSpace
) -> DataFrame:
    """Compute each relay account's weight above the base weight of 1, as ``payer, inflow``.

    ``gain`` is the increase from the last iteration. Once no gain exceeds ``tolerance``, the
    remaining relative error of every weight is below ``tolerance``.
    """
    initial_state = scratch.keep(
        relay_in_edges.groupBy(F.col("payee").alias("payer")).agg(
            F.sum("portion").alias("inflow"), F.sum("portion").alias("gain")
        )
    )
    inter_relay_edges = scratch.keep(
        relay_in_edges.filter("from_relay").drop("from_relay")
    )
    key_distribution = KeyDistribution(inter_relay_edges)

    def run_iteration(state: DataFrame) -> DataFrame:
        joined = lookup_join(
            inter_relay_edges,
            state,
            "payer",
            salt_by="payee",
            how="inner",
            spread=key_distribution,
        )
        contributions = joined.select(
            F.col("payee").alias("payer"),
            (F.col("portion") * F.col("inflow")).alias("inflow"),
            (F.col("portion") * F.col("gain")).alias("gain"),
        )
        return (
            contributions.unionByName(initial_state.withColumn("gain", F.lit(0.0)))
            .groupBy("payer")
            .agg(F.sum("inflow").alias("inflow"), F.sum("gain").alias("gain"))
        )

    state, unconverged = initial_state, True
    while unconverged:
        for _ in range(_HOPS_PER_PASS):
            state = run_iteration(state)
        state, unconverged = scratch.keep_measured(
            state, F.count_if(F.col("gain") > tolerance)
        )
    return state.drop("gain")
