"""Tracing of stolen funds using temporal reachability over the transfer graph."""

from collections.abc import Iterator
from itertools import count, islice, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.labels import is_labelled_fraud
from tallyguard.operators.lookup import KeyDistribution, lookup_join
from tallyguard.sources.scratch import ScratchSpace, materialize, scratch_space

# Most paths end within this many hops. Shortcut edges only pay off for longer paths.
_HOPS_BEFORE_SHORTCUTS = 10


def trace_stolen_funds(log: DataFrame) -> DataFrame:
    """Find every account reachable from a fraudulent transfer, with its earliest arrival step.

    A transfer propagates funds if its sender was reached in that hour or earlier. Each iteration
    expands only the accounts whose ``reached_step`` just improved, until none does. ``is_direct``
    marks the recipients of the fraudulent transfers themselves.

    Long paths are traversed in phases. Each phase prunes routes that can no longer improve the
    result, such as those into a hub that was reached earlier, and builds shortcut edges from the
    rest by path doubling.
    """
    transfers = log.filter(F.col("tx_type") == "TRANSFER").dropna(
        subset=["step", "namedest"]
    )
    direct_recipients = (
        transfers.filter(is_labelled_fraud())
        .groupBy(F.col("namedest").alias("account_id"))
        .agg(F.min("step").alias("reached_step"))
        .withColumns({"is_direct": F.lit(True), "improved": F.lit(True)})
    )
    with scratch_space(log.sparkSession, "tracing") as scratch:
        routes = scratch.keep(_build_routes(transfers))
        reached, shortcut_iter = scratch.keep(direct_recipients), repeat(None)
        for num_iterations in count(_HOPS_BEFORE_SHORTCUTS, 2):
            key_distribution = KeyDistribution(routes)
            for shortcuts in islice(shortcut_iter, num_iterations):
                arrivals = _expand_frontier(
                    routes, reached.filter("improved"), key_distribution
                )
                if shortcuts is not None:
                    arrivals = arrivals.union(_expand_frontier(shortcuts, reached))
                merged = _merge(reached, arrivals)
                reached, num_improved = scratch.keep_measured(
                    merged, F.count_if("improved")
                )
                if not num_improved:
                    return materialize(reached.drop("improved"), "reached-accounts")
            pruned = scratch.keep(_prune_routes(routes, reached))
            routes, shortcut_iter = pruned.drop("is_new"), _iter_shortcuts(
                pruned, scratch
            )


def _prune_routes(routes: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep routes that could improve a payee's arrival step; ``is_new`` flags unreached payees."""
    reached_payees = reached.select(F.col("account_id").alias("payee"), "reached_step")
    is_new = F.col("reached_step").isNull()
    return (
        lookup_join(routes, reached_payees, "payee", salt_by="payer")
        .filter(is_new | (F.col("arrives") < F.col("reached_step")))
        .select(*routes.columns, is_new.alias("is_new"))
    )


def _build_routes(transfers: DataFrame) -> DataFrame:
    """Build distinct payer-to-payee edges, traversable if the payer is reached by ``departs``."""
    routes = transfers.filter(F.col("nameorig") != F.col("namedest")).select(
        F.col("nameorig").alias("payer"),
        F.col("namedest").alias("payee"),
        F.col("step").alias("departs"),
        F.col("step").alias("arrives"),
    )
    return routes.distinct()


def _expand_frontier(
    routes: DataFrame, reached: DataFrame, spread: KeyDistribution | None = None
) -> DataFrame:
    frontier = reached.select(F.col("account_id").alias("payer"), "reached_step")
    outgoing = lookup_join(
        routes, frontier, "payer", salt_by="payee", how="inner", spread=spread
    )
    traversable = outgoing.filter(F.col("reached_step") <= F.col("departs"))
    return traversable.select(F.col("payee").alias("account_id"), "arrives")


def _merge(reached: DataFrame, arrivals: DataFrame) -> DataFrame:
    previous = F.min("reached_step")
    earliest = F.least(F.min("reached_step"), F.min("arrives"))
    return (
        reached.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            earliest.alias("reached_step"),
            (F.count_if("is_direct") > 0).alias("is_direct"),
            (~earliest.eqNullSafe(previous)).alias("improved"),
        )
    )


def _iter_shortcuts(routes: DataFrame, scratch: ScratchSpace) -> Iterator[DataFrame]:
    """Yield one shortcut edge per account, spanning up to 2, then 4, then 8 transfers, and so on.

    Shortcuts are seeded with each account's latest route to a payee that has outgoing routes,
    preferring unreached payees. Each shortcut is a real chain of transfers, so it speeds up
    convergence without changing the result.
    """
    payers = routes.select(F.col("payer").alias("payee")).distinct()
    extendable = lookup_join(routes, payers, "payee", salt_by="payer", how="left_semi")
    best_route = F.max(F.struct("is_new", "departs", "arrives", "payee")).alias("route")
    seed_routes = extendable.groupBy("payer").agg(best_route).select("payer", "route.*")
    shortcuts = scratch.keep(seed_routes.drop("is_new"))
    while True:
        shortcuts = scratch.keep(_double_shortcuts(shortcuts))
        yield shortcuts


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut with its payee's shortcut, if the two are in chronological order."""
    successors = shortcuts.select(
        F.col("payer").alias("payee"),
        F.struct("payee", "departs", "arrives").alias("next"),
    )
    can_extend = F.col("arrives") <= F.col("next.departs")
    updates = {
        c: F.when(can_extend, F.col("next")[c]).otherwise(F.col(c))
        for c in ("payee", "arrives")
    }
    return (
        lookup_join(shortcuts, successors, "payee", salt_by="payer")
        .withColumns(updates)
        .drop("next")
    )
