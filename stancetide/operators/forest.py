"""Traverse trees of any depth and width using O(log depth) joins.

The input has one row per node, with its string `id` and the id of its `parent`. A parent may be
null or reference a missing node, and parent links may form cycles.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.operators.skew import HotKeys
from stancetide.schemas import BIGINT, STRING, build_schema
from stancetide.sources.scratch import materialize_and_count

# A node's resolved path: its highest known ancestor (`top`), the distance to it, and its parent.
_PATH_SEGMENT_SCHEMA = build_schema(id=STRING, top=STRING, depth=BIGINT, above=STRING)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's `root_id` and `depth`, and whether its ancestor path is `broken`.

    A path is broken if the root's parent is missing or if it reaches a cycle; in the latter case
    root and depth are null. Uses pointer jumping: each iteration doubles a node's resolved path
    segment by appending that of the next ancestor. Only unresolved nodes are rewritten. Initial
    segments are found per Arrow batch without a join, so co-locating related nodes is faster.
    """
    segments = nodes.select("id", "parent").mapInArrow(
        _resolve_ancestors_in_batches, _PATH_SEGMENT_SCHEMA
    )
    current, pending_count = materialize_and_count(
        segments.withColumn("climbing", F.col("above").isNotNull()), "climbing"
    )
    resolved_dfs = []
    while pending_count:
        segment_lookup = _union(current, *resolved_dfs).select(
            F.col("id").alias("above"),
            F.struct("top", "depth", "above", "climbing").alias("next"),
        )
        pending = current.filter("climbing")
        extended = (
            HotKeys.of(pending, "above", pending_count)
            .lookup(pending, segment_lookup)
            .selectExpr(
                "id",
                "coalesce(next.top, top) AS top",
                "depth + coalesce(next.depth + 1, 0) AS depth",
                "if(next IS NULL, above, next.above) AS above",
                "coalesce(next.climbing, false) AS climbing",
            )
        )
        resolved_dfs.append(current.filter("NOT climbing"))
        current, remaining_count = materialize_and_count(extended, "climbing")
        # A tree's highest pending node always resolves, so no progress means only cycles remain.
        if remaining_count == pending_count:
            break
        pending_count = remaining_count
    return _union(current, *resolved_dfs).select(
        "id",
        F.when(~F.col("climbing"), F.col("top")).alias("root_id"),
        F.when(~F.col("climbing"), F.col("depth").cast("int")).alias("depth"),
        F.col("above").isNotNull().alias("broken"),
    )


def aggregate_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each non-leaf node's child count, `height` and sums of `measures` over descendants.

    Nodes whose ancestor path reaches a cycle are excluded, and a missing parent still gets a row.
    In iteration k, a node holds the totals of the 2^k levels starting at itself and propagates
    them to its ancestor 2^k hops up. Each descendant therefore contributes to each ancestor
    exactly once, without materializing the transitive closure.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    active, active_count = materialize_and_count(
        nodes.filter(F.col("parent").isNotNull()).selectExpr(
            "id", "parent AS ancestor", "0L AS height", *measures
        )
    )
    contribution_dfs, hops = [], 1
    while True:
        contributions = active.select(
            F.col("ancestor").alias("id"),
            (F.col("height") + hops).alias("height"),
            *measures
        )
        contribution_dfs.append(
            contributions.withColumn("from_child", F.lit(hops == 1))
        )
        partial_totals = (
            active.unionByName(contributions, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max("ancestor").alias("ancestor"),
                F.max("height").alias("height"),
                *sums
            )
        )
        ancestor_lookup = active.select(
            F.col("id").alias("ancestor"), F.col("ancestor").alias("further")
        )
        active, remaining_count = materialize_and_count(
            HotKeys.of(active, "ancestor", active_count)
            .lookup(partial_totals, ancestor_lookup, "inner")
            .select("id", F.col("further").alias("ancestor"), "height", *measures)
        )
        # A tree's highest active node always drops out, so no progress means only cycles remain.
        if remaining_count in (0, active_count):
            break
        active_count, hops = remaining_count, 2 * hops
    return (
        _union(*contribution_dfs)
        .groupBy("id")
        .agg(
            F.count_if("from_child").alias("children"),
            F.max("height").alias("height"),
            *sums
        )
        .join(active, "id", "left_anti")
    )


def _resolve_ancestors_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each node's highest ancestor reachable within the same Arrow batch."""
    for batch in batches:
        ids, parents = batch.columns
        parent_idx = pc.index_in(parents, ids).fill_null(-1).to_numpy()
        depth = (parent_idx >= 0).astype(np.int64)
        top_idx = np.where(depth, parent_idx, np.arange(len(batch)))
        for _ in range(len(batch).bit_length()):
            depth = depth + depth[top_idx]
            top_idx = top_idx[top_idx]
        yield pa.record_batch(
            [ids, ids.take(top_idx), depth, parents.take(top_idx)],
            _PATH_SEGMENT_SCHEMA.names,
        )


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
