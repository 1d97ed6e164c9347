"""Graph algorithms implemented as iterative joins and aggregations."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stancetide.functions.columns import sum_or_zero
from stancetide.operators.skew import HotKeys
from stancetide.schemas import STRING, build_schema
from stancetide.session import choose_num_partitions
from stancetide.sources.scratch import (
    cached,
    checkpoint,
    materialize,
    materialize_and_count,
)

_ENDPOINT_COLUMNS = ("one", "other")
_MIN_EDGES_PER_TASK = 50_000


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct edges with `source`, `target` and `weight` columns.

    Returns each `node` with its `score`, `weight_in` and `weight_out`. A score is a uniform base
    score plus the damped inflow. Rank that does not flow along an edge is redistributed through
    the base score, so dangling nodes need no separate pass.
    """
    edges, edge_count = materialize_and_count(edges)
    endpoints_expr = "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    nodes, node_count = materialize_and_count(
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))

    hot_keys = HotKeys.of(edges, "source", edge_count)
    num_partitions = choose_num_partitions(
        edges.sparkSession, edge_count, _MIN_EDGES_PER_TASK
    )
    # Partition and sort once, so that each iteration shuffles scores but never edges.
    links = (
        hot_keys.split(edges, by=["target"])
        .join(
            hot_keys.copy(nodes.withColumnRenamed("node", "source")),
            hot_keys.join_columns,
        )
        .select(
            *hot_keys.join_columns,
            "target",
            (F.col("weight") / F.col("weight_out")).alias("share"),
        )
        .repartition(num_partitions, *hot_keys.join_columns)
        .sortWithinPartitions(*hot_keys.join_columns)
    )
    damped_inflow = damping * F.coalesce("inflow", F.lit(0.0))
    base_score = 1 / node_count
    inflows = nodes.select(F.col("node").alias("source"), F.lit(0.0).alias("inflow"))
    with cached(links):
        for _ in range(iterations):
            observation = Observation()
            inflows = checkpoint(
                links.join(hot_keys.copy(inflows), hot_keys.join_columns, "left")
                .groupBy(F.col("target").alias("source"))
                .agg(
                    F.sum(F.col("share") * (damped_inflow + base_score)).alias("inflow")
                )
                .observe(observation, sum_or_zero("inflow").alias("total"))
            )
            base_score = (1 - damping * observation.get["total"]) / node_count
    return nodes.join(
        inflows.withColumnRenamed("source", "node"), "node", "left"
    ).select(*nodes.columns, (damped_inflow + base_score).alias("score"))


def compute_component_sizes(edges: DataFrame) -> DataFrame:
    """Compute the connected components of distinct undirected edges between `one` and `other`.

    Returns each component's `smallest` node and its counts of `nodes` and `edges`. Uses randomized
    contraction: each iteration merges every node into the lowest-hash node reachable within one
    batch of edges, which includes its neighbours. A component contained in one batch finishes in
    one iteration, and any graph shrinks by a constant factor in expectation, long paths included
    (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges, edge_count = materialize_and_count(
        edges.select(*_ENDPOINT_COLUMNS).orderBy(*_ENDPOINT_COLUMNS)
    )
    node_stats = (
        edges.select(F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("edge_ends"))
        .withColumns({"smallest": F.col("node"), "nodes": F.lit(1).cast("bigint")})
    )
    aggregates = [
        F.min("smallest").alias("smallest"),
        F.sum("nodes").alias("nodes"),
        F.sum("edge_ends").alias("edge_ends"),
    ]
    finished_dfs = []
    while edge_count:
        merges = materialize(
            node_stats.unionByName(
                _find_merge_candidates(edges, step=len(finished_dfs)),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.min_by("choice", "lot").alias("leader"), *aggregates)
        )
        finished_dfs.append(merges.filter(F.col("leader").isNull()).drop("leader"))
        active_merges = merges.filter(F.col("leader").isNotNull())
        node_stats = active_merges.drop("node").withColumnRenamed("leader", "node")
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, edge_count, active_merges)
        )
    components = reduce(
        DataFrame.unionByName, finished_dfs, node_stats.groupBy("node").agg(*aggregates)
    )
    return components.selectExpr("smallest", "nodes", "edge_ends DIV 2 AS edges")


def _find_merge_candidates(edges: DataFrame, step: int) -> DataFrame:
    """Find, per `node` and edge batch, the reachable node (`choice`) with the lowest hash key (`lot`)."""

    def hash_key(endpoint: str) -> Column:
        # Order by hash, with the serialized node as a tiebreaker for hash collisions.
        return F.concat(
            F.hex(F.xxhash64(endpoint, F.lit(step))), F.to_json(F.array(endpoint))
        )

    node_type = edges.schema["one"].dataType
    return edges.select(
        *_ENDPOINT_COLUMNS,
        *(
            hash_key(endpoint).alias(f"{endpoint}_lot")
            for endpoint in _ENDPOINT_COLUMNS
        ),
    ).mapInArrow(
        _find_merge_candidates_in_batches,
        build_schema(node=node_type, choice=node_type, lot=STRING),
    )


def _find_merge_candidates_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns[:2])
        hash_keys = pa.concat_arrays(batch.columns[2:])
        ranks = pc.rank(hash_keys, tiebreaker="dense").to_numpy()
        _, unique_idx, node_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        target_idx = unique_idx[
            find_min_reachable_nodes(node_ids.reshape(2, -1), len(unique_idx))
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(unique_idx),
                "choice": nodes.take(target_idx),
                "lot": hash_keys.take(target_idx),
            }
        )


def find_min_reachable_nodes(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return each node's lowest reachable node, by hooking and pointer jumping to convergence."""
    min_reachable = np.arange(node_count)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(min_reachable, endpoints.max(axis=0), endpoints.min(axis=0))
        for _ in range(node_count.bit_length()):
            min_reachable = min_reachable[min_reachable]
        endpoints = min_reachable[endpoints]
    return min_reachable


def _contract_edges(edges: DataFrame, edge_count: int, merges: DataFrame) -> DataFrame:
    """Map each endpoint to its merge leader, then drop self-loops and duplicate edges."""
    mapped_edges = edges
    for endpoint in _ENDPOINT_COLUMNS:
        leaders = merges.select(
            F.col("node").alias(endpoint), F.col("leader").alias(f"{endpoint}_leader")
        )
        mapped_edges = HotKeys.of(edges, endpoint, edge_count).lookup(
            mapped_edges, leaders, "inner", by=edges.columns
        )
    leader_cols = F.col("one_leader"), F.col("other_leader")
    return (
        mapped_edges.select(
            F.least(*leader_cols).alias("one"), F.greatest(*leader_cols).alias("other")
        )
        .filter(F.col("one") != F.col("other"))
        .distinct()
    )
