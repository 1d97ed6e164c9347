"""Tests for the query plan and partitioning properties that let jobs scale out."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stancetide.operators import graphs
from stancetide.operators.hourly import parse_and_label_messages
from stancetide.operators.ordered import with_previous_value
from stancetide.operators.skew import HotKeys
from stancetide.plans import audience, collection, hourly, threads, words
from stancetide.plans.threads_sql import AUTHOR_INFLUENCE
from stancetide.schemas import ENVELOPE_SCHEMA
from stancetide.session import choose_num_partitions, session_settings
from stancetide.sources import key_filter
from stancetide.sources.scratch import checkpoint
from tests.builders import make_edge_case_tables, make_lexicon_scorer, write_tables
from tests.comparing import (
    assert_results_equal,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tables"), **make_edge_case_tables(seed=3)
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("one_file", [False, True])
def test_hourly_stance_runs_in_jvm_and_shuffles_only_partial_aggregates(
    spark, data_dir, tmp_path, plan_of, one_file
):
    """A log with fewer files than cores is repartitioned first to keep all cores busy."""
    num_files = 1 if one_file else spark.sparkContext.defaultParallelism
    for name in ("comment_topic.parquet", "stance_lexicon.parquet"):
        df = spark.read.parquet(f"{data_dir}/{name}")
        df.repartition(num_files).write.parquet(str(tmp_path / name))
    plan = plan_of(hourly.hourly_stance(spark, str(tmp_path)))
    assert plan.count("Exchange") - plan.count("REPARTITION_BY_NUM") == 1
    assert (
        one_file
        or "REPARTITION" not in plan
        and "ReadSchema: struct<value:binary>" in plan
    )
    assert "partial_count" in plan
    assert "Python" not in plan and "Join" not in plan


def test_label_filter_does_not_repeat_parsing_or_scoring(spark, data_dir, plan_of):
    log_df = spark.read.schema(ENVELOPE_SCHEMA).parquet(
        f"{data_dir}/comment_topic.parquet"
    )
    plan = plan_of(
        parse_and_label_messages(log_df, make_lexicon_scorer(spark)).filter(
            "label = 'for' AND ups > 0"
        )
    )
    assert (
        plan.count("from_json(StructField(timestamp")
        == plan.count("regexp_extract_all(")
        == 1
    )


@pytest.mark.parametrize("query", [audience.top_comments, words.content_tokens])
def test_ranking_windows_apply_group_limit_before_shuffle(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert plan.count(", Partial") == plan.count("Window [") > 0


def test_topic_filter_uses_single_arrow_udf(spark, data_dir, plan_of):
    plan = plan_of(collection.collector_funnel(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_partition_count_scales_with_data_up_to_shuffle_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        sizes = [0, 10 * cores, 128 * 4000, 10**12]
        assert [choose_num_partitions(spark, size, 1) for size in sizes] == [
            1,
            cores,
            4000,
            5000,
        ]


def test_parent_lookup_reuses_deduplication_partitioning(spark, data_dir, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(collection.parent_context(spark, data_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(shuffle_inputs) == 3
        and sum("body" in columns for columns in shuffle_inputs) == 1
    )


def test_thread_coverage_prunes_text_columns(spark, data_dir, plan_of):
    plan = plan_of(threads.thread_coverage(spark, data_dir), "formatted")
    assert "body" not in plan and "selftext" not in plan


def test_iterative_job_recovers_from_executor_data_loss(spark, data_dir, monkeypatch):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_and_drop_executor_data(df):
        checkpointed_df = checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_and_drop_executor_data)
    assert_results_equal(
        threads.author_influence(spark, data_dir), run_sql(AUTHOR_INFLUENCE, data_dir)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    keys = ["hot"] * 40 + ["hot but unknown"] * 20 + [None] * 20 + ["cold", "unknown"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold", 2), ("unused", 3)], "key string, found int"
    )
    salted_df = HotKeys.of(df, "key").lookup(df, lookup_df, how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salting_spreads_hot_key_across_partitions(spark):
    df = spark.range(4000).withColumn("key", F.greatest(F.col("id") - 3000, F.lit(0)))
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), F.lit("text").alias("found")
    )
    joined_df = HotKeys.of(df, "key").lookup(df, lookup_df)
    partition_sizes_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 800


@pytest.mark.usefixtures("as_if_huge")
def test_aqe_skew_join_splits_duplicate_rows_with_same_salt(spark, plan_of):
    duplicates_df = spark.range(50_000).select(
        F.greatest(F.col("id") - 49_900, F.lit(0)).alias("id")
    )
    df = duplicates_df.withColumn("key", F.col("id"))
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.lit("text").alias("found")
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_threshold_conf):
        joined_df = HotKeys.of(df, "key").lookup(df, lookup_df)
        assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("as_if_huge")
def test_previous_value_propagates_across_range_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaaaabcd"), step, rng.choice([step] + [None] * 60))
        for step in range(900)
    ]
    last_by_key, expected = {}, []
    for key, step, value in rows:
        expected.append((key, step, value, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else value
    timeline_df = spark.createDataFrame(rows, "key string, step int, value int")
    result_df = with_previous_value(
        timeline_df, "key", ["step"], "value", row_bound=len(rows)
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (key_filter.FILTER_WORDS, 510)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    filtered_rows = collect_sorted_rows(
        key_filter.apply_bloom_filter(df, keys_df.union(keys_df))
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) <= most
    )
    assert (
        key_filter.apply_bloom_filter(df, keys_df.selectExpr("int(key) AS key")).count()
        == 5000
    )


@pytest.mark.parametrize("words", [1, key_filter.FILTER_WORDS])
def test_resolves_duplicates_at_any_bloom_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = spark.range(520).selectExpr("nullif(id % 500, 0) AS key", "id > 510 AS value")
    deduplicated_df = key_filter.resolve_duplicates(
        df, ["key"], lambda duplicates_df: duplicates_df.distinct()
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(df.distinct())
