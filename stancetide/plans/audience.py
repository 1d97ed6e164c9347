"""Author and upvote queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.operators import audience, sketches
from stancetide.operators.rows import latest_copies
from stancetide.plans.inputs import Inputs
from stancetide.sources.scratch import store


def top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most upvoted comments per day and stance."""
    return audience.get_top_comments(Inputs(spark, data_dir).labelled)


def stance_by_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stances by author activity to show whether a few prolific authors drive a lead."""
    return audience.summarize_stance_by_activity(Inputs(spark, data_dir).labelled)


def community_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the author overlap between each watched community and every other community."""
    inputs = Inputs(spark, data_dir)
    return audience.compute_community_overlap(
        latest_copies(inputs.comments), inputs.watched
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct authors per community from persisted daily sketches."""
    inputs = Inputs(spark, data_dir)
    daily_sketches = store(
        sketches.build_daily_author_sketches(inputs.comments),
        inputs.work / "author_sketches",
    )
    daily_counts = sketches.estimate_distinct_authors(daily_sketches, F.col("day"))
    return daily_counts.unionByName(
        sketches.estimate_distinct_authors(daily_sketches, F.lit("all"))
    )


def approx_ups_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upvote quantiles per community and stance, since viral comments skew the sums."""
    return sketches.estimate_upvote_quantiles(Inputs(spark, data_dir).labelled)
