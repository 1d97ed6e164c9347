"""Tests for result tables, append logs, dashboard panels, topics and scratch storage."""

import gzip
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from stancetide.operators import dashboard, maintenance
from stancetide.schemas import BIGINT, HOURLY_STANCE_SCHEMA, STRING, build_schema
from stancetide.session import session_settings
from stancetide.sources.append_log import AppendLog
from stancetide.sources.keyed_table import CatalogTable, KeyedTable, open_hourly_table
from stancetide.sources.panels import PanelStore
from stancetide.sources.scratch import materialize, get_shared_folder
from stancetide.sources.tables import collect_parameter_rows
from stancetide.sources.topics import open_topic
from tests.builders import epoch_at, make_df, to_naive_utc
from tests.comparing import collect_sorted_rows

COUNTS_SCHEMA = build_schema(key=STRING, total=BIGINT)


def make_counts_df(spark, **totals):
    return make_df(
        spark,
        [{"key": key, "total": total} for key, total in totals.items()],
        COUNTS_SCHEMA,
    )


def hourly(spark, **measures):
    rows = [
        (to_naive_utc(epoch_at(10)), "Harbour", label, *values)
        for label, values in measures.items()
    ]
    return make_df(
        spark,
        [dict(zip(HOURLY_STANCE_SCHEMA.names, row)) for row in rows],
        HOURLY_STANCE_SCHEMA,
    )


@pytest.fixture
def table(folder) -> KeyedTable:
    return KeyedTable(folder, COUNTS_SCHEMA, ["key"], compact_after=2).create()


def test_upsert_replaces_rows_and_create_is_idempotent(spark, table):
    assert table.read().isEmpty()
    table.upsert(make_counts_df(spark, a=1, b=2))
    snapshot_df = table.read()
    table.create().upsert(make_counts_df(spark, b=None, c=3))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None), ("c", 3)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]


def test_deletes_survive_compaction_and_keys_can_be_reinserted(spark, table):
    table.upsert(make_counts_df(spark, a=1, b=2, c=3))
    table.merge(
        upserts=make_counts_df(spark, d=4), deletes=make_counts_df(spark, a=0, b=0)
    )
    assert not table.superseded()
    table.upsert(make_counts_df(spark, b=5))
    assert len(table.superseded()) == 3
    table.upsert(make_counts_df(spark, c=6))
    assert collect_sorted_rows(table.read()) == [("b", 5), ("c", 6), ("d", 4)]
    assert not any(table.superseded()[0] in path for path in table.read().inputFiles())


def test_small_commits_are_compacted_without_rewriting_base_files(spark, table):
    table.upsert(
        spark.range(50_000).selectExpr("sha(string(id)) AS key", "id AS total")
    )
    base_files = set(table.read().inputFiles())
    first_row_df = table.read().filter("total = 0")
    table.delete(first_row_df)
    for total in range(6):
        table.upsert(make_counts_df(spark, a=-total))
    assert base_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().filter("total <= 0")) == [("a", -5)]
    assert len(table.folder.names()) == 4


def test_writer_cleans_up_only_its_own_commits(spark, table):
    for total in range(3):
        table.upsert(make_counts_df(spark, a=total))
    KeyedTable(table.folder, COUNTS_SCHEMA, ["key"]).compact()
    assert len(table.superseded()) == 3
    table.compact()
    assert not table.superseded() and collect_sorted_rows(table.read()) == [("a", 2)]


def test_empty_upsert_creates_no_commit(spark, table, tmp_path):
    table.upsert(make_counts_df(spark))
    assert not table.folder.names() and not list((tmp_path / "_pending").iterdir())


def test_lookup_prunes_date_partitions(spark, folder, tmp_path):
    table = open_hourly_table(folder)
    today_df = hourly(spark, neutral=(2, 5), against=(1, 1))
    table.upsert(
        today_df.withColumn("date", F.timestamp_seconds(F.lit(0))).union(today_df)
    )
    table.upsert(hourly(spark, neutral=(3, 6)))
    # Corrupt the other day's file so that any read of that partition fails.
    (other_day_file,) = tmp_path.glob("*/part=0/*.parquet")
    other_day_file.write_text("not Parquet")
    lookup_keys_df = today_df.filter("label = 'neutral'").select("date", "label")
    assert collect_sorted_rows(table.read(only=lookup_keys_df)) == collect_sorted_rows(
        hourly(spark, neutral=(3, 6))
    )


def test_lookup_prunes_buckets(spark, table):
    table.upsert(spark.range(400_000).selectExpr("string(id) AS key", "id AS total"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.read(only=spark.sql("SELECT '77' AS key"))
        assert collect_sorted_rows(result_df) == [("77", 77)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_counts_df(spark, a=1))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            make_counts_df(spark, a=2).withColumn(
                "total", F.raise_error("lost").cast("bigint")
            )
        )
    with pytest.raises(AnalysisException):
        table.upsert(make_counts_df(spark, a=3).drop("total"))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_log_append_is_idempotent_per_entry(spark, folder):
    log = AppendLog(folder, COUNTS_SCHEMA)
    append_results = [
        log.append(make_counts_df(spark, a=1), entry)
        for entry in ("first", "first", "second")
    ]
    assert list(map(bool, append_results)) == [True, False, True]
    assert log.read().count() == 2


def test_catalog_table_is_created_once_and_written_by_column_name(spark, folder):
    spark.sql(f"CREATE DATABASE results LOCATION '{folder.path}'")
    table = CatalogTable(spark, "results.hourly", provider="parquet")
    table.create().upsert(hourly(spark, neutral=(2, 5)))
    assert collect_sorted_rows(table.create().read()) == collect_sorted_rows(
        hourly(spark, neutral=(2, 5))
    )


def test_large_topic_entry_is_split_into_multiple_gzip_files(spark, folder, tmp_path):
    messages_df = spark.range(60_000, numPartitions=1).selectExpr("string(id) AS value")
    open_topic(spark, folder.path, "comments").publish(messages_df, "first")
    lines_per_file = [
        gzip.decompress(path.read_bytes()).split() for path in tmp_path.rglob("*.gz")
    ]
    assert sorted(map(len, lines_per_file)) == [10_000, 25_000, 25_000]
    assert sorted(int(line) for lines in lines_per_file for line in lines) == list(
        range(60_000)
    )


def test_topic_reads_both_compressed_and_uncompressed_files(spark, folder):
    topic = open_topic(spark, folder.path, "comments")
    spark.sql("SELECT 'plain é' AS value").write.text((topic.folder / "earlier").path)
    topic.publish(spark.sql("SELECT 'packed 石' AS value"), "later")
    topic.publish(spark.sql("SELECT '' AS value WHERE false"), "empty")
    assert collect_sorted_rows(topic.read().selectExpr("string(value)")) == [
        ("packed 石",),
        ("plain é",),
    ]


@pytest.mark.usefixtures("spark")
def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss():
    spark = MagicMock()
    open_topic(spark, "kafka://one:9092,two:9092", "comments").stream()
    spark.readStream.format.assert_called_once_with("kafka")
    options = spark.readStream.format().options.call_args.kwargs
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "comments",
        "earliest",
    )
    assert options["failOnDataLoss"] == "false"


def test_backfill_replaces_totals_and_is_idempotent(spark, folder):
    table = open_hourly_table(folder)
    table.upsert(hourly(spark, neutral=(2, 5), against=(1, 1)))
    for _ in range(2):
        stored_df = maintenance.backfill(table, hourly(spark, neutral=(1, None)))
        assert collect_sorted_rows(stored_df.drop("date", "subreddit")) == [
            ("against", 1, 1, "live"),
            ("neutral", 1, None, "backfill"),
        ]


def test_relabel_replaces_table_contents(spark, folder):
    table = open_hourly_table(folder)
    table.upsert(hourly(spark, neutral=(2, 5), against=(1, 1), unlabelled=(1, None)))
    relabelled_df = hourly(spark, neutral=(3, 6), unlabelled=(1, None))
    maintenance.relabel(table, relabelled_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(relabelled_df)


def test_repeated_repair_is_noop(spark, folder):
    table = open_hourly_table(folder)
    table.upsert(hourly(spark, neutral=(2, None), against=(1, None)))
    recomputed_df = hourly(spark, neutral=(2, 4), against=(1, None), unlabelled=(1, 1))
    assert maintenance.repair(table, recomputed_df).count() == 2
    files = set(table.read().inputFiles())
    assert maintenance.repair(table, recomputed_df).isEmpty()
    assert set(table.read().inputFiles()) == files
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(recomputed_df)


def test_refresh_replaces_all_panels_with_consistent_totals(spark, folder):
    table = open_hourly_table(folder / "hourly")
    panels = PanelStore(folder / "panels")
    for totals_df in (hourly(spark, neutral=(2, 5)), hourly(spark, against=(5, 1))):
        table.upsert(totals_df)
        dashboard.refresh(table, panels)
    for name in (
        "headline",
        "comments_by_community",
        "comments_by_label",
        "cumulative_by_label",
    ):
        assert collect_sorted_rows(panels.read(name).agg(F.sum("comments"))) == [(7,)]


def test_panel_path_contains_only_latest_version_across_restarts(
    spark, folder, tmp_path
):
    first_run = PanelStore(folder)
    second_run = PanelStore(folder)
    for total, panels in enumerate([first_run, first_run, second_run, second_run]):
        panels.replace({"totals": make_counts_df(spark, a=total)})
        assert pq.read_table(tmp_path / "totals").to_pylist() == [
            {"key": "a", "total": total}
        ]
    (superseded_dir,) = (tmp_path / "_superseded").iterdir()
    assert pq.read_table(superseded_dir)["total"].to_pylist() == [1]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).path.removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_oversized_parameter_table_raises_instead_of_truncating(spark):
    assert len(collect_parameter_rows(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_parameter_rows(spark.range(4), limit=3)
