"""Exact deduplication that resolves hot keys before the shuffle to avoid skew.

Misra-Gries summaries identify candidate hot digests, and an exact count verifies them and selects
the row to keep for each. This small table is broadcast, so duplicates of a hot text are resolved
map-side. Only the remaining rows are shuffled by digest, and none of their groups holds more than
`1 / max_frequent` of all rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.columns import evaluate_once
from stancetide.llm.corpus import ascii_lower, sanitize_text
from stancetide.sources.scratch import materialize, materialize_and_count

# A text is hot if it occurs in over 1 / MAX_HOT_KEYS of all rows, so fewer than this many are hot.
MAX_HOT_KEYS = 10_000


def find_exact_duplicates(
    docs: DataFrame, max_frequent: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary `digest` for each input row.

    Texts are duplicates if they are identical after ASCII lower-casing; null is treated as empty.
    In each group, the row with the largest id is kept, with null ids ranked last. Repeated rows
    all count towards `group_size`, and only one of them is kept. `max_frequent` affects performance
    only, never the result.
    """
    digests, row_count = materialize_and_count(compute_row_digests(docs))
    flagged = _flag_hot_digests(
        digests, find_hot_digests(digests, row_count, max_frequent)
    )
    digest_window = Window.partitionBy("digest")
    non_hot_rows = flagged.filter("NOT frequent").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
            "kept": _row_number_in_group() == 1,
        }
    )
    hot_rows = flagged.filter("frequent").withColumn(
        "kept", F.expr("number = keep_number")
    )
    return non_hot_rows.unionByName(hot_rows).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_frequent: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all columns.

    If the row to keep is itself repeated, each task sends only one copy to the shuffle.
    """
    digests, row_count = materialize_and_count(compute_row_digests(docs))
    rows = docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        evaluate_once(text_digest()).alias("digest"),
    )
    return (
        _flag_hot_digests(rows, find_hot_digests(digests, row_count, max_frequent))
        .filter("NOT frequent OR doc_id <=> keep_id")
        .withColumn("place", _row_number_in_group())
        .filter("place = 1")
        .select("row.*")
    )


def text_digest() -> Column:
    """Return the SHA-256 `digest` of the normalised text."""
    return F.unhex(F.sha2(ascii_lower(sanitize_text()), 256)).alias("digest")


def compute_row_digests(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `digest` and a unique `number`, stable once materialized."""
    return docs.select(
        "doc_id", text_digest(), F.monotonically_increasing_id().alias("number")
    )


def find_hot_digests(
    digests: DataFrame, row_count: int, max_frequent: int
) -> DataFrame:
    """Return each hot `digest` that has duplicates, with `group_size`, `keep_id` and `keep_number`.

    The merged summaries undercount by at most half the threshold, so every hot digest has an
    estimate above half the threshold. Fewer than `2 * max_frequent` digests can qualify, which
    bounds the broadcast size.
    """
    if max_frequent < 1:
        raise ValueError("max_frequent must be positive")
    threshold = row_count / max_frequent
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(misra_gries, 2 * max_frequent), "digest binary, estimate bigint"
        )
        .groupBy("digest")
        .agg(F.sum("estimate").alias("estimate"))
        .filter(F.col("estimate") > threshold / 2)
    )
    return materialize(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.max(F.struct("doc_id", "number")).alias("winner"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > max(threshold, 1))
        .selectExpr(
            "digest", "group_size", "winner.doc_id keep_id", "winner.number keep_number"
        )
    )


def misra_gries(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Estimate digest frequencies with a Misra-Gries summary of at most `counters` rows.

    For n input digests, each estimate undercounts by at most n / (counters + 1). Whole batches are
    merged as in Agarwal et al., "Mergeable summaries", PODS 2012.
    """
    digests = pa.array([], pa.binary())
    estimates = np.empty(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [digests, batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        weights = np.concatenate([estimates, np.ones(batch.num_rows, np.int64)])
        estimates = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        if len(estimates) > counters:
            estimates -= np.partition(estimates, -counters - 1)[-counters - 1]
        digests = encoded.dictionary.filter(estimates > 0)
        estimates = estimates[estimates > 0]
    yield pa.record_batch({"digest": digests, "estimate": estimates})


def _flag_hot_digests(rows: DataFrame, hot_digests: DataFrame) -> DataFrame:
    """Add a `frequent` flag and, for hot digests, `keep_id`, `keep_number` and `group_size`."""
    joined = rows.join(F.broadcast(hot_digests), "digest", "left")
    return joined.withColumn("frequent", F.col("group_size").isNotNull())


def _row_number_in_group() -> Column:
    return F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
