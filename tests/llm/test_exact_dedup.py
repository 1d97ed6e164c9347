"""Tests for exact deduplication and its Misra-Gries hot-digest detection."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stancetide.llm import exact_dedup, queries
from stancetide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stancetide.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.comparing import assert_results_equal, sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, get_physical_plan, with_conflicting_columns

LONG_TEXT = "long " * 400_000
ROWS = [
    *[(1, "Hello"), (2, "hELLO"), (3, "hello "), (4, "É"), (5, "é")],
    *[(6, None), (7, ""), (None, ""), (None, "nameless")],
    *[(8, "twice"), (8, "twice"), (9, LONG_TEXT + "a"), (10, LONG_TEXT + "b")],
]


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    result_df = queries.exact_duplicate_groups(spark, corpus_dir)
    assert_results_equal(result_df, corpus_sql(EXACT_DUPLICATE_GROUPS))


@pytest.mark.parametrize("max_frequent", [1, 5, 10_000])
def test_edge_cases_match_on_broadcast_and_shuffle_paths(spark, max_frequent):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), max_frequent
    )
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (None, 3, 4, 5, 9, 10)]
    hello_rows = [(1, 2, 2, False), (2, 2, 2, True)]
    twice_rows = [(8, 8, 2, False), (8, 8, 2, True)]
    empty_rows = [(None, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True)]
    assert collect_sorted_rows(result_df.drop("digest")) == sort_rows(
        unique_rows + hello_rows + twice_rows + empty_rows
    )


@pytest.mark.parametrize("max_frequent", [1, 10_000])
def test_drop_exact_duplicates_preserves_all_columns(spark, max_frequent):
    docs_df = with_conflicting_columns(documents(spark, ROWS), "keep_id", "beaten")
    deduplicated_df = drop_exact_duplicates(docs_df, max_frequent)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
    ]
    assert set(collect_sorted_rows(deduplicated_df)) < set(collect_sorted_rows(docs_df))


def test_finds_exactly_the_digests_above_frequency_threshold(spark):
    texts = (
        ["hot"] * 1000 + ["warm"] * 301 + ["mild"] * 300 + list(map(str, range(1399)))
    )
    random.Random(0).shuffle(texts)
    digests_df = exact_dedup.compute_row_digests(documents(spark, enumerate(texts)))
    hot_digests_df = exact_dedup.find_hot_digests(
        digests_df.repartition(5), len(texts), max_frequent=10
    )
    assert collect_sorted_rows(hot_digests_df.select("group_size")) == [(301,), (1000,)]


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_stays_spread_across_partitions(spark, doc_id):
    columns = F.lit(doc_id).cast("long").alias("doc_id"), F.lit("again").alias("text")
    skewed_df = spark.range(4000, numPartitions=4).select(*columns)
    result_df = find_exact_duplicates(skewed_df)
    counts_df = result_df.groupBy("keep_id", "group_size", "kept").count()
    assert collect_sorted_rows(counts_df) == [
        (doc_id, 4000, False, 3999),
        (doc_id, 4000, True, 1),
    ]
    assert result_df.select(F.spark_partition_id()).distinct().count() > 1
    deduplicated_df = drop_exact_duplicates(skewed_df)
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df) == [(doc_id, "again")]


def test_misra_gries_summary_has_bounded_size_and_error():
    rng = random.Random(1)
    stream = [str(int(3000 ** rng.random())).encode() for _ in range(20_000)]
    batches = pa.table({"digest": stream}).to_batches(700)
    (summary,) = exact_dedup.misra_gries(40, iter(batches))
    estimates = Counter(dict(zip(*summary.to_pydict().values())))
    assert 0 < len(estimates) <= 40
    assert all(
        0 <= n - estimates[item] <= len(stream) / 41
        for item, n in Counter(stream).items()
    )


def test_handles_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
