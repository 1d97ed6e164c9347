"""Tests for the dashboard panels, using hourly totals small enough to verify by hand."""

from datetime import date

from stancetide.operators import dashboard
from stancetide.schemas import HOURLY_STANCE_SCHEMA
from tests.builders import epoch_at, make_df, to_naive_utc
from tests.comparing import collect_sorted_rows


def hourly(spark, *rows):
    """Build an hourly totals DataFrame from (hour, community, label, comments[, upvotes]) rows."""
    records = [
        dict(zip(HOURLY_STANCE_SCHEMA.names, (to_naive_utc(epoch_at(hour)), *rest)))
        for hour, *rest in rows
    ]
    return make_df(spark, records, HOURLY_STANCE_SCHEMA)


def collect_rows_by_hour(df) -> list[tuple]:
    return [
        ((timestamp - to_naive_utc(epoch_at())).total_seconds() / 3600, *rest)
        for timestamp, *rest in collect_sorted_rows(df)
    ]


def test_majority_requires_more_than_half(spark):
    rows = [
        (0, "Harbour", "for", 1, 4),
        (1, "Harbour", "against", 1),
        (0, "Mill", "for", 2),
    ]
    assert collect_sorted_rows(
        dashboard.comments_by_community(hourly(spark, *rows))
    ) == [
        ("Harbour", 2, 4, 0.5, False),
        ("Mill", 2, None, 0.5, False),
    ]
    majority_df = dashboard.comments_by_community(
        hourly(spark, *rows, (2, "Mill", "for", 1))
    )
    assert collect_sorted_rows(
        majority_df.filter("has_majority")["subreddit", "share"]
    ) == [("Mill", 0.6)]


def test_rankings_break_ties_by_name(spark):
    totals_df = hourly(
        spark,
        (0, "Mill", "for", 2),
        (0, "Harbour", "against", 2),
        (0, "Weir", "neutral", 0),
    )
    assert collect_sorted_rows(
        dashboard.comments_by_label(totals_df)["rank", "label", "share"]
    ) == [
        (1, "against", 0.5),
        (2, "for", 0.5),
        (3, "neutral", 0.0),
    ]
    assert collect_sorted_rows(dashboard.get_top_communities(totals_df, limit=1)) == [
        ("against", "Harbour", 1, 2),
        ("all", "Harbour", 1, 2),
        ("for", "Mill", 1, 2),
    ]


def test_leading_label_carries_totals_forward_and_breaks_ties_by_name(spark):
    counts = [(0, "for", 3), (1, "against", 1), (5, "against", 2), (6, "for", 2)]
    totals_df = hourly(
        spark, *((hour, "Mill", label, count) for hour, label, count in counts)
    )
    assert collect_rows_by_hour(dashboard.find_leading_label(totals_df)) == [
        (0, "for", 3, 3, False),
        (1, "for", 3, 2, False),
        (5, "against", 3, 0, True),
        (6, "for", 5, 2, True),
    ]
    assert [
        row[-1]
        for row in collect_rows_by_hour(dashboard.cumulative_by_label(totals_df))
    ] == [3, 1, 3, 5]


def test_stance_mix_can_differ_between_comments_and_upvotes(spark):
    counts = [("for", 3, 3), ("against", 1, 5), ("neutral", 4, 9), ("unlabelled", 7, 9)]
    totals_df = hourly(
        spark, *((0, "Mill", *row) for row in counts), (0, "Weir", "unlabelled", 1)
    )
    assert collect_sorted_rows(dashboard.compute_community_stance_mix(totals_df)) == [
        ("Mill", 4, 3, 1, 7, 3, 5, 0.25, -4.0),
        ("Weir", 0, 0, 0, 1, 0, 0, None, None),
    ]


def test_rollup_subtotals_count_distinct_active_hours(spark):
    totals_df = hourly(
        spark, (23, "Mill", "for", 1), (23, "Weir", "for", 2), (24, "Mill", "for", 4)
    )
    overall_df = dashboard.compute_daily_rollup(totals_df).filter(
        "subreddit IS NULL AND label IS NULL"
    )
    assert collect_sorted_rows(overall_df["day", "comments", "active_hours"]) == [
        (None, 7, 2),
        (date(2024, 3, 18), 3, 1),
        (date(2024, 3, 19), 4, 1),
    ]


def test_rolling_share_uses_time_based_window_across_gaps(spark):
    rows = [(0, "Mill", "for", 6), (23, "Mill", "against", 2), (24, "Mill", "for", 2)]
    totals_df = hourly(spark, *rows)
    assert collect_rows_by_hour(
        dashboard.compute_rolling_share(totals_df).drop("subreddit", "label")
    ) == [
        (0, 6, 6, 1.0),
        (23, 2, 8, 0.25),
        (24, 2, 4, 0.5),
    ]


def test_spike_must_exceed_three_times_trailing_hourly_mean(spark):
    counts_by_community = {
        "Harbour": [(0, 48), (24, 6)],
        "Mill": [(0, 48), (24, 7)],
        "Weir": [(0, 4), (25, 5)],
    }
    rows = [
        (hour, community, "for", count)
        for community, counts in counts_by_community.items()
        for hour, count in counts
    ]
    assert collect_rows_by_hour(
        dashboard.detect_volume_spikes(hourly(spark, *rows)).drop("top_label")
    ) == [
        (0, "Harbour", 48, 0.0),
        (0, "Mill", 48, 0.0),
        (24, "Mill", 7, 2.0),
        (25, "Weir", 5, 0.0),
    ]
