"""Queries over threads, reply trees and the reply graph."""

from pyspark.sql import DataFrame, SparkSession

from stancetide.operators import threads
from stancetide.operators.topic import flag_on_topic_posts
from stancetide.plans.inputs import Inputs
from stancetide.sources.scratch import materialize


def thread_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure archive completeness for each thread."""
    inputs = Inputs(spark, data_dir)
    return threads.compute_thread_coverage(inputs.comments, inputs.posts)


def thread_stance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each on-topic thread's size, authors, stances and for/against balance."""
    inputs = Inputs(spark, data_dir)
    on_topic_posts = flag_on_topic_posts(inputs.posts, inputs.gate).filter("on_topic")
    return threads.summarize_threads(inputs.labelled_archive, on_topic_posts)


def reply_stance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate replies and their upvotes by community, parent stance and reply stance."""
    labelled = Inputs(spark, data_dir).labelled_archive
    return threads.compute_reply_stance_matrix(
        materialize(labelled.drop("link_id", "author"))
    )


def reply_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth in the reply tree and its root comment."""
    return threads.compute_reply_depths(Inputs(spark, data_dir).comments)


def reply_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate size, depth, upvotes and stances over each comment's reply subtree."""
    labelled = Inputs(spark, data_dir).labelled_archive
    return threads.aggregate_subtrees(
        materialize(labelled.select("id", "parent_id", "ups", "label"))
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by their centrality in the reply graph."""
    return threads.compute_author_influence(Inputs(spark, data_dir).comments)


def debate_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of authors who reply to each other within each thread."""
    return threads.find_mutual_reply_components(Inputs(spark, data_dir).comments)
