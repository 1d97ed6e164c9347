"""Queries for vocabulary statistics and topic keyword analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.operators import topic, vocabulary
from stancetide.operators.rows import latest_copies
from stancetide.plans.inputs import Inputs


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each archived comment and remove stop words."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.tokenise(latest_copies(inputs.comments), inputs.stop_words)


def stemmed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of the archived comments, with each token's stem and frequencies."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.build_stemmed_vocabulary(
        latest_copies(inputs.comments), inputs.stop_words
    )


def approx_frequent_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stems that account for at least 0.1% of the tokens in archived comments."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.find_frequent_stems(
        latest_copies(inputs.comments), inputs.stop_words
    )


def distinctive_stems_by_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most distinctive stems for each stance."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.find_distinctive_stems(inputs.labelled, inputs.stop_words)


def trending_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 stems per day by day-over-day growth."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.find_trending_stems(inputs.messages, inputs.stop_words)


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's matched keywords and on-topic flags for stemmed and literal matching."""
    inputs = Inputs(spark, data_dir)
    return topic.flag_on_topic_posts(inputs.posts, inputs.gate).select(
        "id",
        "keywords",
        "on_topic",
        (F.size("literal_keywords") > 0).alias("on_topic_literal"),
    )


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post and comment counts per keyword, including post matches when left unstemmed."""
    inputs = Inputs(spark, data_dir)
    return topic.compute_keyword_coverage(inputs.posts, inputs.comments, inputs.gate)


def missed_topic_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threads that the topic filter drops despite having on-topic comments."""
    inputs = Inputs(spark, data_dir)
    return topic.find_missed_threads(inputs.posts, inputs.comments, inputs.gate)


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 candidates for new topic keywords."""
    inputs = Inputs(spark, data_dir)
    return topic.find_keyword_candidates(inputs.posts, inputs.gate)
