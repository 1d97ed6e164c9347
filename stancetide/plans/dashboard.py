"""Dashboard and drill-down queries."""

from pyspark.sql import DataFrame, SparkSession

from stancetide.operators import dashboard
from stancetide.plans.inputs import Inputs
from stancetide.sources.panels import PanelStore
from stancetide.sources.scratch import checkpoint


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels from the stored hourly table and return the headline panel."""
    inputs = Inputs(spark, data_dir)
    panel_store = PanelStore(inputs.work / "panels")
    dashboard.refresh(inputs.stored_hourly, panel_store)
    return panel_store.read("headline")


def comments_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's comment count, upvotes and share of all comments."""
    return dashboard.comments_by_community(checkpoint(Inputs(spark, data_dir).hourly))


def comments_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stances by comment count, with their upvotes and share of all comments."""
    return dashboard.comments_by_label(Inputs(spark, data_dir).hourly)


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communities by comment count, overall and per stance."""
    return dashboard.get_top_communities(Inputs(spark, data_dir).hourly)


def cumulative_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of comments per stance."""
    return dashboard.cumulative_by_label(Inputs(spark, data_dir).hourly)


def leading_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading stance at each hour, its margin and whether the leader changed."""
    return dashboard.find_leading_label(checkpoint(Inputs(spark, data_dir).hourly))


def community_stance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each community's comments and upvotes by stance."""
    return dashboard.compute_community_stance_mix(Inputs(spark, data_dir).hourly)


def daily_stance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by day, community and stance with all subtotals, for the dashboard filters."""
    return dashboard.compute_daily_rollup(Inputs(spark, data_dir).hourly)


def rolling_stance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stance's share of a community's comments over a trailing 24-hour window."""
    return dashboard.compute_rolling_share(Inputs(spark, data_dir).hourly)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly comment volume spikes per community, with the top stance of each spike."""
    return dashboard.detect_volume_spikes(Inputs(spark, data_dir).hourly)
