"""Tests that approximate aggregations match exact results within their error bounds."""

import math

from pyspark.sql import functions as F

from stancetide.operators import sketches
from stancetide.plans.audience import approx_distinct_authors, approx_ups_quantiles
from stancetide.plans.shared_sql import LABELLED_CTE, MESSAGES_CTE, from_epoch_sql
from stancetide.plans.streams import stream_approx_arrival_delay
from tests.builders import epoch_at, make_edge_case_tables, write_tables
from tests.comparing import collect_sorted_rows, run_sql

RANK_ERROR = 0.001


def assert_quantiles(estimates, values: list[int], quantiles) -> None:
    sorted_values = sorted(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(math.floor((quantile - RANK_ERROR) * len(sorted_values)), 1)
        max_rank = math.ceil((quantile + RANK_ERROR) * len(sorted_values))
        assert estimate in sorted_values[min_rank - 1 : max_rank]


def test_distinct_authors_per_day_and_overall(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=4))
    exact_sql = f"""
        SELECT subreddit, coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT author)
        FROM (SELECT *, {from_epoch_sql("created_utc")}::DATE AS day FROM raw_comments)
        WHERE author IS NOT NULL GROUP BY subreddit, ROLLUP (day)"""
    assert collect_sorted_rows(
        approx_distinct_authors(spark, data_dir)
    ) == collect_sorted_rows(run_sql(exact_sql, data_dir))


def test_daily_author_sketches_merge_without_double_counting(spark):
    comments_df = spark.range(300_000).select(
        F.lit("Harbour").alias("subreddit"),
        (F.col("id") % 100_000).cast("string").alias("author"),
        (F.col("id") + epoch_at(0)).alias("created_utc"),
    )
    daily_sketches_df = sketches.build_daily_author_sketches(comments_df)
    overall = sketches.estimate_distinct_authors(
        daily_sketches_df, F.lit("all")
    ).first()
    assert overall.rows_read == 300_000
    assert abs(overall.authors - 100_000) < 3_000


def test_upvote_quantiles(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    exact_sql = f"""WITH {LABELLED_CTE}
        SELECT subreddit, label, list(ups) FROM labelled WHERE ups IS NOT NULL GROUP BY ALL"""
    approx_rows = collect_sorted_rows(approx_ups_quantiles(spark, data_dir))
    for row, (*key, values) in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert row[:3] == (*key, len(values))
        assert_quantiles(row[3:], values, (0.5, 0.9, 0.99))


def test_arrival_delay_quantiles(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=5))
    exact_sql = f"""WITH {MESSAGES_CTE}
        SELECT published_at::DATE,
            list(floor((epoch_us(published_at) - epoch_us(event_time)) / 1000)::BIGINT)
        FROM messages GROUP BY ALL"""
    approx_rows = collect_sorted_rows(stream_approx_arrival_delay(spark, data_dir))
    for row, (day, delays) in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert (row[0], row[1], row[5]) == (day, len(delays), max(delays))
        assert_quantiles(row[2:5], delays, (0.5, 0.95, 0.99))
