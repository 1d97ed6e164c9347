"""Cluster threads into themes by running spherical k-means on their TF-IDF vectors.

Vectors are compared by cosine similarity, so large threads carry no extra weight. Initial centroids
are chosen by hash and sums use integer arithmetic, so the result is independent of partitioning.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.columns import evaluate_once, alias_columns, sum_or_zero
from stancetide.functions.prompts import topic_text
from stancetide.functions.ragged import get_list_offsets, sum_by_offsets
from stancetide.functions.text import distinct_stems
from stancetide.operators.labelling import label_count_aggregates
from stancetide.operators.rows import latest_copies, get_top_n_rows
from stancetide.operators.skew import HotKeys
from stancetide.operators.vocabulary import smoothed_ratio
from stancetide.schemas import INT
from stancetide.sources.scratch import cached, materialize
from stancetide.stances import AGAINST, FOR, STANCES, UNLABELLED

# Stems are hashed to this many features, which bounds the model size without dropping any stem.
MAX_FEATURES = 1 << 18

# Theme assigned to a thread that shares no word with any other thread.
NO_THEME = 0

# Vectors are scaled to this L2 norm and rounded to integers.
_FIXED_POINT_SCALE = 1 << 20


class ThreadThemes(NamedTuple):
    """Each thread's assigned `theme`, and the number of `texts` per thread containing each `stem`."""

    threads: DataFrame
    stem_counts: DataFrame


def fit_themes(
    posts: DataFrame,
    comments: DataFrame,
    stop_words: Iterable[str],
    num_themes: int = 12,
    max_iterations: int = 20,
    seed: int = 0,
) -> ThreadThemes:
    """Cluster threads into at most `num_themes` themes, numbered from 1.

    `posts` has one row per thread to cluster, and `comments` holds the fetched comments.
    """
    threads = posts.select("link_id")
    thread_comments = HotKeys.of(comments, "link_id").lookup(
        latest_copies(comments), threads, "left_semi"
    )
    stem_counts = materialize(
        posts.select("link_id", topic_text().alias("body"))
        .unionByName(thread_comments.select("link_id", "body"))
        .select("link_id", F.explode(distinct_stems("body", stop_words)).alias("stem"))
        .groupBy("link_id", "stem")
        .agg(F.count("*").alias("texts"))
    )
    with cached(_compute_tf_idf(stem_counts, threads.count())) as vectors:
        candidates = (
            vectors.select("entries")
            .distinct()
            .orderBy(F.xxhash64("entries", F.lit(seed)))
        )
        centroids = _init_centroids(candidates.limit(num_themes))
        if not len(centroids):
            return ThreadThemes(
                threads.withColumn("theme", F.lit(NO_THEME)), stem_counts
            )
        for _ in range(max_iterations):
            previous_centroids, centroids = centroids, _update_centroids(
                vectors, centroids
            )
            if np.array_equal(previous_centroids, centroids):
                break
        assignments = _with_nearest_centroid(vectors, centroids).selectExpr(
            "link_id", "centre + 1 AS theme"
        )
        thread_themes = threads.join(assignments, "link_id", "left").fillna(
            {"theme": NO_THEME}
        )
        return ThreadThemes(materialize(thread_themes), stem_counts)


def build_theme_report(
    themes: ThreadThemes, labelled: DataFrame, num_top_stems: int = 10
) -> DataFrame:
    """Report each theme's top stems, thread and comment counts, and stance distribution."""
    count_aggs = {"comments": F.count("*")} | label_count_aggregates(
        (*STANCES, UNLABELLED)
    )
    thread_totals = labelled.groupBy("link_id").agg(
        *alias_columns(count_aggs), F.sum("ups").alias("total_ups")
    )
    net_support = F.col(f"{FOR}_comments") - F.col(f"{AGAINST}_comments")
    labelled_count = F.col("comments") - F.col(f"{UNLABELLED}_comments")
    return (
        themes.threads.join(thread_totals, "link_id", "left")
        .groupBy("theme")
        .agg(
            F.count("*").alias("threads"),
            *(sum_or_zero(name).alias(name) for name in count_aggs),
            F.sum("total_ups").alias("total_ups"),
        )
        .withColumn("leaning", F.try_divide(net_support, labelled_count))
        .join(_get_top_stems(themes, num_top_stems), "theme", "left")
    )


def _compute_tf_idf(stem_counts: DataFrame, thread_count: int) -> DataFrame:
    """Compute each thread's sparse TF-IDF vector as `entries` of `feature` and `weight`.

    Threads that share no feature with another are dropped. The broadcast table and the collected
    arrays each hold at most `MAX_FEATURES` entries.
    """
    feature = F.pmod(F.xxhash64("stem"), F.lit(MAX_FEATURES)).alias("feature")
    term_frequencies = stem_counts.groupBy("link_id", feature).agg(
        F.sum("texts").alias("texts")
    )
    weight = F.col("texts") * F.log((thread_count + 1) / F.col("count"))
    entries = F.sort_array(F.collect_list(F.struct("feature", weight.alias("weight"))))
    l2_norm = F.sqrt(
        F.aggregate("entries.weight", F.lit(0.0), lambda acc, x: acc + x * x)
    )

    def normalize_entry(entry: Column) -> Column:
        fixed_point_weight = F.round(
            entry["weight"] * _FIXED_POINT_SCALE / F.col("length")
        ).cast("bigint")
        return entry.withField("weight", fixed_point_weight)

    return (
        term_frequencies.join(
            F.broadcast(term_frequencies.groupBy("feature").count()), "feature"
        )
        .groupBy("link_id")
        .agg(entries.alias("entries"), F.max("count").alias("most_threads"))
        .filter("most_threads > 1")
        .withColumn("length", evaluate_once(l2_norm))
        .select("link_id", F.transform("entries", normalize_entry).alias("entries"))
    )


def _init_centroids(vectors: DataFrame) -> np.ndarray:
    rows = vectors.select("entries.feature", "entries.weight").collect()
    centroids = np.zeros((len(rows), MAX_FEATURES), np.int32)
    for centroid, (features, weights) in zip(centroids, rows):
        centroid[features] = weights
    return centroids


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one spherical k-means iteration, collecting at most one sum per centroid and feature."""
    totals = (
        _with_nearest_centroid(vectors, centroids)
        .select("centre", F.inline("entries"))
        .groupBy("centre", "feature")
        .sum("weight")
    )
    centroid_ids, feature_ids, weight_sums = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    cluster_sums = np.zeros(centroids.shape)
    cluster_sums[centroid_ids, feature_ids] = weight_sums
    norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
    return np.rint(cluster_sums * _FIXED_POINT_SCALE / np.maximum(norms, 1)).astype(
        np.int32
    )


def _with_nearest_centroid(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `centre`, the index of the nearest centroid by cosine similarity; ties go to the first."""
    sparse_centroids = [
        (np.flatnonzero(centroid), centroid[centroid != 0]) for centroid in centroids
    ]

    @F.arrow_udf(INT)
    def find_nearest_centroid(features: pa.Array, weights: pa.Array) -> pa.Array:
        indices = features.flatten().to_numpy()
        values = weights.flatten().to_numpy()
        dense_centroids = (
            np.bincount(*centroid, minlength=MAX_FEATURES).astype(np.int64)
            for centroid in sparse_centroids
        )
        dot_products = [
            sum_by_offsets(centroid[indices] * values, get_list_offsets(features))
            for centroid in dense_centroids
        ]
        return pa.array(np.argmax(dot_products, axis=0), pa.int32())

    return vectors.withColumn(
        "centre", find_nearest_centroid("entries.feature", "entries.weight")
    )


def _get_top_stems(themes: ThreadThemes, limit: int) -> DataFrame:
    stem_total = F.sum("count").over(Window.partitionBy("stem"))
    stem_scores = (
        HotKeys.of(themes.stem_counts, "link_id")
        .lookup(themes.stem_counts, themes.threads, by=["stem"])
        .groupBy("theme", "stem")
        .count()
        .withColumn("elsewhere", stem_total - F.col("count"))
        .withColumn("score", smoothed_ratio("count", "elsewhere"))
    )
    ranked_stems = F.sort_array(F.collect_list(F.struct("rank", "stem")))
    return (
        get_top_n_rows(stem_scores, limit, [F.desc("score"), "stem"], per=["theme"])
        .groupBy("theme")
        .agg(F.array_join(ranked_stems["stem"], ", ").alias("typical_stems"))
    )
