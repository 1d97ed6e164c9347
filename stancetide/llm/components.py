"""Connected components by iterative local contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancetide.llm.corpus import lookup
from stancetide.operators.graphs import find_min_reachable_nodes
from stancetide.operators.skew import HotKeys
from stancetide.sources.scratch import materialize, materialize_and_count

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory use.
_BATCHES_PER_GROUP = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with the `leader` of its connected component.

    `edges` has the bigint endpoint columns `one` and `other`. The leader is an arbitrary node of
    the component. In each iteration, tasks contract each of their local neighbourhoods to a
    pseudo-randomly chosen root, and only roots that share a node remain connected. For any graph,
    each iteration removes a constant fraction of the nodes in expectation (Lacki, Mirrokni and
    Wlodarczyk, "Connected components at scale via local contractions", 2018).
    """
    edges, edge_count = materialize_and_count(edges.select("one", "other"))
    step_mappings = []
    while edge_count or not step_mappings:
        roots, edge_count = materialize_and_count(
            _roots(edges, edge_count, step=len(step_mappings)), "root != leader"
        )
        step_mappings.append(roots.where("root = leader").select("node", "leader"))
        # Two roots get one edge per shared node. Deduplicate, as salting cannot split equal edges.
        root_links = roots.where("root != leader")
        edges = root_links.selectExpr("root AS one", "leader AS other").distinct()

    leaders = step_mappings.pop()
    for mapping in reversed(step_mappings):
        final_leaders = leaders.selectExpr("node AS leader", "leader AS final")
        joined = lookup(mapping, final_leaders, "leader", by=["node"])
        leaders = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return leaders


def _roots(edges: DataFrame, edge_count: int, step: int) -> DataFrame:
    """Return each `node` with every `root` that tasks assigned to it, and the minimum as `leader`."""
    reversed_edge = F.struct(F.col("other").alias("one"), F.col("one").alias("other"))
    symmetric_edges = edges.select(
        F.inline(F.array(F.struct("one", "other"), reversed_edge))
    )
    hot_keys = HotKeys.of(symmetric_edges, "one", 2 * edge_count)
    neighbourhoods = (
        hot_keys.split(symmetric_edges, by=["other"])
        .repartition(*hot_keys.join_columns)
        .sortWithinPartitions("one")
        .select("one", "other")
    )
    return (
        neighbourhoods.mapInArrow(
            partial(_contract_edges, step), "node bigint, root bigint"
        )
        .repartition("node")
        .distinct()
        .withColumn("leader", F.min("root").over(Window.partitionBy("node")))
    )


def _contract_edges(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_GROUP):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(group).columns]
        )
        hashes = pd.util.hash_array(
            endpoints ^ step
        )  # Bijective, so distinct nodes never collide.
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = nodes[find_min_reachable_nodes(node_indices.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots})
