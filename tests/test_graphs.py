"""Tests for tree traversals and graph algorithms against pure Python reference implementations."""

import random
from collections import Counter

import pytest

from stancetide.operators.forest import aggregate_descendants, find_roots
from stancetide.operators.graphs import compute_component_sizes, page_rank
from stancetide.session import session_settings
from tests.comparing import sort_rows, collect_sorted_rows

PARENTS = {
    "chain0": None,
    **{f"chain{depth}": f"chain{depth - 1}" for depth in range(1, 34)},
    **{f"fan{i}": "chain3" for i in range(40)},
    "orphan": "never fetched",
    "orphan's child": "orphan",
    "alone": None,
    "self": "self",
    **{f"ring{i}": f"ring{(i + 1) % 3}" for i in range(3)},
    "into ring": "ring0",
}


def chain_of(node: str) -> list[str] | None:
    """Return the path from the node to its root, or None if the path contains a cycle."""
    path = [node]
    while PARENTS[path[-1]] in PARENTS:
        if PARENTS[path[-1]] in path:
            return None
        path.append(PARENTS[path[-1]])
    return path


@pytest.fixture
def nodes(spark):
    rows = [(node, parent, len(node)) for node, parent in PARENTS.items()]
    return spark.createDataFrame(rows, "id string, parent string, weight bigint")


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("tasks", [1, 8])
def test_roots_and_depths(nodes, tasks):
    def get_expected_row(node: str) -> tuple:
        if path := chain_of(node):
            return node, path[-1], len(path) - 1, PARENTS[path[-1]] is not None
        return node, None, None, True

    assert collect_sorted_rows(find_roots(nodes.repartition(tasks, "id"))) == sort_rows(
        map(get_expected_row, PARENTS)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_descendant_totals(nodes):
    descendant_depths = {}
    for path in filter(None, map(chain_of, PARENTS)):
        for depth, ancestor in enumerate([*path[1:], PARENTS[path[-1]]], start=1):
            descendant_depths.setdefault(ancestor, {})[path[0]] = depth
    assert collect_sorted_rows(aggregate_descendants(nodes, ["weight"])) == sort_rows(
        (
            node,
            list(depths.values()).count(1),
            max(depths.values()),
            sum(map(len, depths)),
        )
        for node, depths in descendant_depths.items()
        if node is not None
    )


@pytest.mark.usefixtures("as_if_huge")
def test_page_rank_with_hub_and_dangling_nodes(spark):
    rng = random.Random(0)
    edges = Counter(
        (rng.choice([0, rng.randrange(10)]), rng.randrange(1, 30)) for _ in range(150)
    )
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(source for source, _ in edges.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges.elements():
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = spark.createDataFrame(rows, "source int, target int, weight bigint")
    ranks_df = page_rank(edges_df, iterations=4)
    assert dict(collect_sorted_rows(ranks_df.select("node", "score"))) == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("edges_per_batch", ["3", "1000"])
def test_connected_components_of_long_path_star_and_triangle(spark, edges_per_batch):
    path = [(node, node + 1) for node in range(40)]
    star = [(150, node) for node in range(100, 130)]
    triangle = [(200, 201), (202, 201), (200, 202)]
    edges_df = spark.createDataFrame(path + star + triangle, "one int, other int")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        assert collect_sorted_rows(compute_component_sizes(edges_df)) == [
            (0, 41, 40),
            (100, 31, 30),
            (200, 3, 3),
        ]
