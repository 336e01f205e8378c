"""Local moving phase of the Louvain method, for graphs with zero-based integer node ids.

Nodes are partitioned into blocks of bounded size. Each iteration takes three shuffles: aggregate
community volumes, send node updates to neighbouring blocks, and select each node's move. A hub is
a node with too many edges for one block; its edges are stored in its neighbours' blocks instead.

Tables exchanged between blocks:

* ``edges``: both endpoints, as indices into the block's subscribed nodes, and payment count.
* ``watchers``: node, and a block subscribed to its community updates.
* ``members``: node, degree, community.
* ``shares``: community, partial volume (sum of member degrees in one block), and that block.
* ``volumes``: community, and volume (sum of all member degrees).
* ``news``: node updates, as node, degree, community, volume.
* ``ties``: candidate moves, as the ``news`` columns followed by a candidate community, its volume,
  and the payment count between the node and that community.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.graph.blocks import (
    Blocks,
    Tables,
    filter_messages,
    run_starts,
    sum_by_key,
    unpack,
)
from tallyguard.graph.links import symmetrize_edges
from tallyguard.sources.scratch import ScratchSpace

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds on average edges per block. The minimum applies when splitting a graph to use more cores.
MOST_BLOCK_EDGES = 500_000
_MIN_EDGES_PER_BLOCK = 100_000


def move_nodes(
    edges_df: DataFrame,
    total: int,
    min_gain: float,
    scratch: ScratchSpace,
    start: DataFrame | None = None,
) -> DataFrame:
    """Move nodes between communities until convergence and return the best grouping found.

    Nodes begin in the ``start`` grouping, or in singleton communities by default. Iterations
    alternate between allowing moves only to larger communities and only to smaller ones. Otherwise
    two nodes that move simultaneously could swap communities indefinitely.
    """
    blocks, hubs = _plan_blocks(edges_df)
    partition_key = F.when(F.col("node").isin(hubs), F.col("other")).otherwise(
        F.col("node")
    )
    directed_edges = symmetrize_edges(edges_df).withColumn("home", partition_key)
    packed = blocks.pack(directed_edges, "links", "home", "node", "other", "payments")
    graph = scratch.keep(blocks.deliver(packed, _index_edges))
    nodes = filter_messages(graph, "degrees")
    if start is not None:
        nodes = nodes.union(blocks.pack(start, "start", "node", "node", "group"))
    states = [scratch.keep(blocks.deliver(nodes, _initialize_nodes))]
    scores = []
    edges = filter_messages(graph, "edges")
    subscribers = filter_messages(states[0], "watchers")
    for iteration in count():
        params = {"total": total, "upward": iteration % 2 == 0}
        volumes = blocks.deliver(
            filter_messages(states[-1], "shares"), _aggregate_volumes
        )
        updates = blocks.deliver(
            volumes.union(filter_messages(states[-1], "members")).union(subscribers),
            _send_node_updates,
        )
        moves = blocks.deliver(
            updates.union(edges),
            partial(_compute_candidate_weights, hubs=hubs, **params),
        )
        next_state, score = scratch.keep_measured(moves, F.sum("figure"))
        if hubs:
            hub_candidates = blocks.deliver(
                filter_messages(next_state, "ties"),
                partial(_prune_hub_candidates, **params),
            )
            moves = blocks.deliver(hub_candidates, partial(_select_moves, **params))
            hub_state, hub_score = scratch.keep_measured(moves, F.sum("figure"))
            next_state = next_state.union(hub_state)
            score = score + hub_score
        # Round so that floating-point summation order cannot affect the result.
        scores.append(round(score / (2 * total), 9) if total else 0.0)
        if iteration >= 2 and max(scores[-2:]) < max(scores[:-2]) + min_gain:
            best = filter_messages(states[scores.index(max(scores))], "members")
            return scratch.keep(unpack(best, "node", "degree", "group").drop("degree"))
        states.append(next_state)


def _plan_blocks(edges: DataFrame) -> tuple[Blocks, list[int]]:
    """Return the block partitioner and hub node ids. There are always fewer hubs than blocks."""
    num_edges = 2 * edges.count()
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.ceil(num_edges / MOST_BLOCK_EDGES)
    blocks = Blocks(
        max(1, min_blocks, min(num_cores, num_edges // _MIN_EDGES_PER_BLOCK))
    )
    if num_edges <= 2 * MOST_BLOCK_EDGES:
        return blocks, []
    hubs = (
        symmetrize_edges(edges)
        .groupBy("node")
        .count()
        .filter(F.col("count") > MOST_BLOCK_EDGES)
    )
    return blocks, [row["node"] for row in hubs.collect()]


def _index_edges(blocks: Blocks, block: int, tables: Tables) -> Iterator[dict]:
    node, other, payments = tables["links"]
    node_ids, indices = np.unique(np.concatenate([node, other]), return_inverse=True)
    edges = np.vstack([indices.reshape(2, -1), payments]).compress(
        node != other, axis=1
    )
    yield from blocks.send("edges", block, *edges.take(np.argsort(edges[0]), axis=1))
    _, degrees = sum_by_key(
        indices, np.concatenate([payments, np.zeros_like(payments)])
    )
    yield from blocks.send(
        "degrees", node_ids, node_ids, degrees, np.full_like(node_ids, block)
    )


def _initialize_nodes(blocks: Blocks, block: int, tables: Tables) -> Iterator[dict]:
    node_ids, degrees, subscribers = tables["degrees"]
    node, degree = sum_by_key(node_ids, degrees)
    group = (
        tables["start"][1][np.argsort(tables["start"][0])]
        if "start" in tables
        else node
    )
    yield from blocks.send("watchers", block, node_ids, subscribers)
    yield from _assign_communities(blocks, block, node, degree, group)


def _assign_communities(
    blocks: Blocks, block: int, node: np.ndarray, degree: np.ndarray, group: np.ndarray
) -> Iterator[dict]:
    yield from blocks.send("members", block, node, degree, group)
    groups, partial_volumes = sum_by_key(group, degree)
    yield from blocks.send(
        "shares", groups, groups, partial_volumes, np.full_like(groups, block)
    )


def _aggregate_volumes(blocks: Blocks, block: int, tables: Tables) -> Iterator[dict]:
    group, partial_volume, sender = tables["shares"]
    groups, volumes = sum_by_key(group, partial_volume)
    yield from blocks.send(
        "volumes", sender, group, volumes[np.searchsorted(groups, group)]
    )


def _send_node_updates(blocks: Blocks, block: int, tables: Tables) -> Iterator[dict]:
    members, (groups, volumes) = _sort_by_key(tables["members"]), _sort_by_key(
        tables["volumes"]
    )
    updates = np.vstack([members, volumes[np.searchsorted(groups, members[2])]])
    node_ids, subscribers = tables["watchers"]
    yield from blocks.send(
        "news",
        subscribers,
        *updates.take(np.searchsorted(updates[0], node_ids), axis=1),
    )


def _compute_candidate_weights(
    blocks: Blocks,
    block: int,
    tables: Tables,
    hubs: list[int],
    total: int,
    upward: bool,
) -> Iterator[dict]:
    updates = _sort_by_key(tables["news"])
    edges = tables.get("edges", np.empty((3, 0), np.int64))
    is_hub = np.isin(updates[0], hubs)
    # Add zero-weight self-loops so each node's current community is always a candidate.
    loop_indices = np.flatnonzero((updates[0] % blocks.count == block) | is_hub)
    edges = np.hstack(
        [edges, [loop_indices, loop_indices, np.zeros_like(loop_indices)]]
    )

    def build_candidates(node_mask: np.ndarray) -> np.ndarray:
        node, other, payments = edges.compress(node_mask[edges[0]], axis=1)
        return np.vstack(
            [updates.take(node, axis=1), updates[2:].take(other, axis=1), payments]
        )

    hub_candidates = _aggregate_candidates(build_candidates(is_hub))
    yield from blocks.send(
        "ties", hub_candidates[0] + hub_candidates[4], *hub_candidates
    )
    yield from _select_moves(
        blocks, block, {"ties": build_candidates(~is_hub)}, total, upward
    )


def _prune_hub_candidates(
    blocks: Blocks, block: int, tables: Tables, total: int, upward: bool
) -> Iterator[dict]:
    """Forward only each hub's best candidate and current community from this block's candidates."""
    candidates = _aggregate_candidates(tables["ties"])
    best, _ = _find_best_candidates(candidates, total, upward)
    pruned = candidates.take(
        np.union1d(best, np.flatnonzero(candidates[2] == candidates[4])), axis=1
    )
    yield from blocks.send("ties", pruned[0], *pruned)


def _select_moves(
    blocks: Blocks, block: int, tables: Tables, total: int, upward: bool
) -> Iterator[dict]:
    candidates = _aggregate_candidates(tables["ties"])
    best, score = _find_best_candidates(candidates, total, upward)
    node, degree, _, _, target, _, _ = candidates.take(best, axis=1)
    yield from _assign_communities(blocks, block, node, degree, target)
    yield {"figure": score}


def _aggregate_candidates(ties: np.ndarray) -> np.ndarray:
    """Sum edge weights per (node, candidate community) pair, sorted by that key."""
    pair_key = np.ravel_multi_index(
        ties[[0, 4]], ties[[0, 4]].max(axis=1, initial=0) + 1
    )
    order = np.argsort(pair_key, kind="stable")
    starts = run_starts(pair_key[order])
    aggregated = ties.take(order[starts], axis=1)
    aggregated[-1] = np.add.reduceat(ties[-1][order], starts)
    return aggregated


def _find_best_candidates(
    ties: np.ndarray, total: int, upward: bool
) -> tuple[np.ndarray, float]:
    """Return the index of each node's best allowed candidate, and a partial modularity score.

    On equal gain, prefer the current community, then the last candidate. The partial scores sum to
    the modularity before the moves, up to a scale factor and a constant offset.
    """
    node, degree, group, volume, target, target_volume, payments = ties
    is_current = target == group
    gain = payments - degree * ((target_volume - is_current * degree) / (2.0 * total))
    is_larger = np.where(
        target_volume == volume, target > group, target_volume > volume
    )
    allowed = np.flatnonzero(is_current | (is_larger == upward))
    starts = run_starts(node[allowed])
    gains = gain[allowed]
    max_gains = np.repeat(
        np.maximum.reduceat(gains, starts), np.diff(starts, append=len(gains))
    )
    rank = np.where(gains == max_gains, allowed + is_current[allowed] * len(node), -1)
    return np.maximum.reduceat(rank, starts) % len(node), float(gain[is_current].sum())


def _sort_by_key(table: np.ndarray) -> np.ndarray:
    return table.take(np.argsort(table[0], kind="stable"), axis=1)
