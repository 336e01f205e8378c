"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.graph.links import compose_groupings, merge_neighbours, relabel_edges
from tallyguard.llm.tasks import Batches, Columns, map_partitions
from tallyguard.operators.lookup import lookup_join
from tallyguard.sources.scratch import ScratchSpace


def _label_small_graph(batches: Batches) -> Iterator[Columns]:
    edge_batches = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield {"node": nodes, "group": nodes[parent]}


def label_components(
    edges: DataFrame, scratch: ScratchSpace, task_links: int = 500_000
) -> DataFrame:
    """Label each node in the edge list ``node, other`` with its component's lowest id as ``group``.

    The graph is contracted in parallel, by a constant fraction per iteration, until at most
    ``task_links`` edges remain. A single task then labels the remaining graph.
    """
    node_mappings = []
    edges, num_edges = scratch.keep_measured(edges, F.count("*"))
    while num_edges > task_links:
        node_mappings.append(
            scratch.keep(merge_neighbours(edges, seed=len(node_mappings)))
        )
        contracted = relabel_edges(edges, node_mappings[-1]).filter(
            F.col("node") != F.col("other")
        )
        edges, num_edges = scratch.keep_measured(contracted.distinct(), F.count("*"))
    final_mapping = scratch.keep(
        map_partitions(edges.coalesce(1), _label_small_graph, "node long, group long")
    )
    if not node_mappings:
        return final_mapping
    components = compose_groupings([*node_mappings, final_mapping], scratch)
    min_ids = components.groupBy("group").agg(F.min("node").alias("lowest"))
    labelled = lookup_join(components, min_ids, "group", salt_by="node")
    return labelled.select("node", F.col("lowest").alias("group"))
