"""Tests for SimHash clustering against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from stancetide.llm import components, queries, simhash
from stancetide.sources import scratch
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[i : i + shingle_size]), 42):064b}"
        for i in shingle_starts
    ]
    majority_bits = "".join(
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)
    )
    return int(majority_bits or "0", 2)


def reference_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def reference_clusters(fingerprints: dict[int, int], distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_query_matches_reference_on_sample_corpus(spark, corpus_dir, corpus_sql):
    rows = collect_sorted_rows(corpus_sql("SELECT doc_id, text FROM documents"))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    clusters = reference_clusters(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", clusters[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize("size", [1, 3])
def test_edge_case_fingerprints_match_reference(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        "go " * 70_000 + prose(random.Random(0), 9),
    ]
    actual = collect_sorted_rows(
        simhash.compute_fingerprints(documents(spark, enumerate(texts)), size)
    )
    assert [fingerprint % 2**64 for _, fingerprint in actual] == [
        reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "pairwise_limit"), [(0, 32), (1, 32), (2, 999), (3, 2)]
)
def test_clusters_match_reference_regardless_of_bucket_size(
    spark, distance, pairwise_limit
):
    assert_clusters_match_reference(spark, distance, pairwise_limit)


@pytest.mark.usefixtures("as_if_huge")
def test_clusters_match_reference_with_hot_key_splitting(spark):
    assert_clusters_match_reference(spark, distance=2, pairwise_limit=3)


def assert_clusters_match_reference(spark, distance: int, pairwise_limit: int) -> None:
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 0x0123456789ABCDEF]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randrange(distance + 3))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {
        doc_id: value - 2**63
        for doc_id, value in zip(rng.sample(range(999), 503), values)
    }
    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "doc_id long, fingerprint long"
    )
    clusters_df = simhash.group_fingerprints(
        fingerprints_df, distance, pairwise_limit
    ).drop("fingerprint")
    assert collect_sorted_rows(clusters_df) == sort_rows(
        reference_clusters(fingerprints, distance).items()
    )


def test_keeps_one_full_row_per_cluster(spark):
    text = prose(random.Random(2), 20_000)
    rows = [
        (5, text + " end"),
        (3, text),
        (3, text),
        (None, text),
        (None, "all by itself"),
    ]
    rows += [(8, None), (7, " "), (9, "the same id"), (9, "for another text")]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [None, 3, 7, 9, 9]


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_rows_are_reduced_before_texts_are_shuffled(spark):
    docs = documents(
        spark, [(1, "over and over")] * 300 + [(2, "something else entirely")]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    plan_nodes = re.findall("Exchange|Partial", get_physical_plan(deduped_df))
    assert plan_nodes == ["Exchange", "Partial", "Exchange"]
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [1, 2]


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_of_path_and_star_across_partitions(spark):
    edges = (
        [(i, i + 1) for i in range(60)] + [(-1, -i) for i in range(2, 40)] + [(99, 99)]
    )
    edges_df = spark.createDataFrame(edges, "one long, other long")
    root_by_node = dict(components.connected_components(edges_df).collect())
    assert len(root_by_node) == 101
    assert reference_connected_components(
        root_by_node, root_by_node.items()
    ) == reference_connected_components(root_by_node, edges)
    assert len(set(root_by_node.values())) == 3


@pytest.mark.usefixtures("as_if_huge")
def test_edges_between_roots_are_deduplicated(spark, monkeypatch):
    edges_per_step = []
    original_roots = components._roots

    def record_edges(edges, edge_count, step):
        edges_per_step.append(collect_sorted_rows(edges))
        return original_roots(edges, edge_count, step)

    monkeypatch.setattr(components, "_roots", record_edges)
    rng = random.Random(3)
    edges = {(rng.randrange(300), rng.randrange(300)) for _ in range(900)}
    components.connected_components(
        spark.createDataFrame([*edges], "one long, other long")
    )
    assert len(edges_per_step) > 1 and all(
        len(step_edges) == len(set(step_edges)) for step_edges in edges_per_step
    )


def test_clustering_does_not_broadcast_fingerprints(spark, monkeypatch):
    plans, original_store = [], scratch.store

    def record_and_store(df, folder):
        plans.append(get_physical_plan(df))
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "store", record_and_store)
    fingerprints_df = spark.range(40).selectExpr("id AS doc_id", "id AS fingerprint")
    clusters_df = simhash.group_fingerprints(fingerprints_df)
    assert "Broadcast" not in "".join([*plans, get_physical_plan(clusters_df)])
    assert collect_sorted_rows(clusters_df) == [(i, i, 0) for i in range(40)]


def test_deduplication_does_not_broadcast_retained_rows(spark):
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, enumerate(["one", "ONE", "another"]))
    )
    assert "Broadcast" not in get_physical_plan(deduped_df)
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [0, 2]


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
