"""Dashboard panels, all derived from the hourly table.

Window functions here run over aggregates, never raw comments. A partition holds at most one row per
hour and label, so its size depends on the time range rather than on comment volume.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stancetide.functions.columns import sum_or_zero, sum_where
from stancetide.functions.times import epoch_hour, utc_day
from stancetide.operators.rows import argmax_name, get_top_n_rows
from stancetide.sources.keyed_table import ResultTable
from stancetide.sources.panels import PanelStore
from stancetide.sources.scratch import materialize, temporary_steps
from stancetide.stances import AGAINST, FOR, SIDES, STANCES, UNLABELLED


def refresh(table: ResultTable, panels: PanelStore) -> None:
    """Publish the hourly table and all panels from a single snapshot of the stored table."""
    with temporary_steps():
        hourly = materialize(table.read())
        panels.replace(
            {
                "hourly_stance": hourly,
                "headline": headline(hourly),
                "comments_by_community": comments_by_community(hourly),
                "comments_by_label": comments_by_label(hourly),
                "cumulative_by_label": cumulative_by_label(hourly),
            }
        )


def summarize_published_tables(panels: PanelStore) -> DataFrame:
    """Return each published table's row, comment and upvote totals, as external readers see it."""

    def summarize_table(table_name: str) -> DataFrame:
        df = panels.read(table_name).withColumnRenamed("comments_count", "comments")
        ups = "total_ups" if "total_ups" in df.columns else F.lit(None).cast("bigint")
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("table_rows"),
            sum_or_zero("comments").alias("comments"),
            F.sum(ups).alias("total_ups"),
        )

    table_names = (
        "hourly_stance",
        "comments_by_community",
        "comments_by_label",
        "cumulative_by_label",
    )
    return reduce(DataFrame.union, map(summarize_table, table_names))


def headline(hourly: DataFrame) -> DataFrame:
    """Return one row with the overall totals, time range, and top community and stance."""
    top_label = (
        _aggregate_totals(hourly, "label")
        .agg(argmax_name("label", "comments"))
        .scalar()
    )
    first_hour = F.min("first_hour")
    last_hour = F.max("last_hour")
    hours = epoch_hour(last_hour) - epoch_hour(first_hour) + 1
    return (
        hourly.groupBy("subreddit")
        .agg(
            *_total_aggregates(),
            F.min("date").alias("first_hour"),
            F.max("date").alias("last_hour"),
        )
        .agg(
            sum_or_zero("comments").alias("comments"),
            F.sum("total_ups").alias("total_ups"),
            first_hour.alias("first_hour"),
            last_hour.alias("last_hour"),
            F.coalesce(hours, F.lit(0)).alias("hours"),
            F.count("*").alias("communities"),
            argmax_name("subreddit", "comments").alias("top_subreddit"),
            F.try_divide(F.max("comments"), F.sum("comments")).alias(
                "top_subreddit_share"
            ),
        )
        .withColumn("top_label", top_label)
    )


def comments_by_community(hourly: DataFrame) -> DataFrame:
    """Return each community's comments, upvotes and share, and whether that share exceeds half."""
    total_comments = hourly.agg(F.sum("comments_count")).scalar()
    return _aggregate_totals(hourly, "subreddit").withColumns(
        {
            "share": F.try_divide("comments", total_comments),
            "has_majority": 2 * F.col("comments") > total_comments,
        }
    )


def comments_by_label(hourly: DataFrame) -> DataFrame:
    """Rank labels by comment count, with their upvotes and share of comments."""
    global_window = Window.partitionBy()
    return _aggregate_totals(hourly, "label").select(
        "label",
        F.row_number()
        .over(global_window.orderBy(F.desc("comments"), "label"))
        .alias("rank"),
        "comments",
        "total_ups",
        F.try_divide("comments", F.sum("comments").over(global_window)).alias("share"),
    )


def get_top_communities(hourly: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top communities by comment count, per label and overall (scope 'all')."""
    scoped = hourly.withColumn("scope", F.explode(F.array(F.lit("all"), "label")))
    active = _aggregate_totals(scoped, "scope", "subreddit").filter(
        F.col("comments") > 0
    )
    top_communities = get_top_n_rows(
        active, limit, [F.desc("comments"), "subreddit"], per=["scope"]
    )
    return top_communities.select("scope", "subreddit", "rank", "comments")


def cumulative_by_label(hourly: DataFrame) -> DataFrame:
    """Return each label's comment count and running total for the hours in which it occurs."""
    return _aggregate_totals(hourly, "date", "label").select(
        "date",
        "label",
        "comments",
        F.sum("comments").over(_label_window()).alias("cumulative"),
    )


def find_leading_label(hourly: DataFrame) -> DataFrame:
    """Return each hour's leading label by running total, its margin and whether it changed."""
    by_hour = (
        _aggregate_totals(hourly, "date", "label")
        .groupBy("date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "comments"))).alias(
                "by_label"
            )
        )
    )
    # Densify to one row per hour and label, so that inactive labels carry their totals forward.
    running_totals = (
        by_hour.withColumn("labels", hourly.agg(F.collect_set("label")).scalar())
        .withColumn("label", F.explode("labels"))
        .withColumn(
            "comments", F.coalesce(F.try_element_at("by_label", "label"), F.lit(0))
        )
        .withColumn("total", F.sum("comments").over(_label_window()))
        .withColumn("total_before", F.lag("total").over(_label_window()))
    )
    leader = argmax_name("label", "total")
    runner_up_total = F.get(F.sort_array(F.collect_list("total"), asc=False), 1)
    has_history = F.count("total_before") > 0
    return running_totals.groupBy("date").agg(
        leader.alias("label"),
        F.max("total").alias("cumulative"),
        (F.max("total") - F.coalesce(runner_up_total, F.lit(0))).alias("margin"),
        (has_history & (leader != argmax_name("label", "total_before"))).alias(
            "changed"
        ),
    )


def compute_community_stance_mix(hourly: DataFrame) -> DataFrame:
    """Compute each community's net stance (`leaning`) and gap in mean upvotes (`reward_gap`)."""

    def sum_for_label(measure: str, label: str) -> Column:
        return sum_where(F.col("label") == label, measure)

    comments = {
        label: sum_for_label("comments_count", label)
        for label in (*STANCES, UNLABELLED)
    }
    ups = {side: sum_for_label("total_ups", side) for side in SIDES}
    mean_ups = {side: F.try_divide(ups[side], comments[side]) for side in SIDES}
    labelled_count = sum(comments[stance] for stance in STANCES)
    return hourly.groupBy("subreddit").agg(
        *(total.alias(f"{label}_comments") for label, total in comments.items()),
        *(total.alias(f"{side}_ups") for side, total in ups.items()),
        F.try_divide(comments[FOR] - comments[AGAINST], labelled_count).alias(
            "leaning"
        ),
        (mean_ups[FOR] - mean_ups[AGAINST]).alias("reward_gap"),
    )


def compute_daily_rollup(hourly: DataFrame) -> DataFrame:
    """Cube the totals by UTC day, community and label. A null key marks a subtotal."""
    return (
        hourly.withColumn("day", utc_day("date"))
        .cube("day", "subreddit", "label")
        .agg(*_total_aggregates(), F.count_distinct("date").alias("active_hours"))
    )


def compute_rolling_share(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Compute each label's share of its community's comments over a trailing window of `hours`."""
    comments = F.sum("comments_count")
    label_total = comments.over(_hour_range_window(1 - hours, 0, "subreddit", "label"))
    community_total = comments.over(_hour_range_window(1 - hours, 0, "subreddit"))
    label_total_name = f"comments_{hours}h"
    community_total_name = f"all_{hours}h"
    # Apply the per-community window first so that the per-label window reuses its shuffle.
    return (
        hourly.withColumn(community_total_name, community_total)
        .select(
            "date",
            "subreddit",
            "label",
            label_total.alias(label_total_name),
            community_total_name,
        )
        .withColumn("share", F.try_divide(label_total_name, community_total_name))
    )


def detect_volume_spikes(
    hourly: DataFrame, baseline_hours: int = 24, factor: int = 3, min_comments: int = 5
) -> DataFrame:
    """Return the hours in which a community's volume exceeds `factor` times its trailing mean."""
    baseline_total = F.sum("comments").over(
        _hour_range_window(-baseline_hours, -1, "subreddit")
    )
    comments = F.col("comments")
    return (
        hourly.groupBy("date", "subreddit")
        .agg(
            *_total_aggregates(),
            argmax_name("label", "comments_count").alias("top_label"),
        )
        .withColumn("earlier", F.coalesce(baseline_total, F.lit(0)))
        .filter(comments >= min_comments)
        .filter(comments * baseline_hours > factor * F.col("earlier"))
        .withColumn("baseline", F.col("earlier") / baseline_hours)
        .select("date", "subreddit", "comments", "baseline", "top_label")
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("comments_count").alias("comments"),
        F.sum("total_ups").alias("total_ups"),
    ]


def _aggregate_totals(hourly: DataFrame, *keys: str) -> DataFrame:
    return hourly.groupBy(*keys).agg(*_total_aggregates())


def _label_window() -> WindowSpec:
    return Window.partitionBy("label").orderBy("date")


def _hour_range_window(start: int, end: int, *keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys).orderBy(epoch_hour("date")).rangeBetween(start, end)
    )
