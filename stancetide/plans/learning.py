"""Queries for training new models and running inference with them."""

from pyspark.sql import DataFrame, SparkSession

from stancetide.functions.times import utc_hour
from stancetide.models.loading import TRANSFORMER, load_scorer
from stancetide.operators import themes, training
from stancetide.operators.hourly import parse_and_label_messages
from stancetide.operators.labelling import score_columns
from stancetide.operators.topic import flag_on_topic_posts
from stancetide.plans.inputs import Inputs
from stancetide.sources.keyed_table import open_hourly_table
from stancetide.sources.scratch import materialize
from stancetide.streaming.hourly import (
    LABELLED_MESSAGE_SCHEMA,
    start_labelling,
    start_hourly_aggregation,
)


def train_stance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a stance model, and score the held-out examples with the reloaded model."""
    inputs = Inputs(spark, data_dir)
    scorer = training.train_and_save(inputs.examples, inputs.work / "model")
    return training.predict_test_split(inputs.examples, scorer)


def tune_stance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four hyperparameter settings, then train, save and test the best model."""
    inputs = Inputs(spark, data_dir)
    return training.tune(inputs.examples, inputs.work / "model")


def stream_label_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, label the message stream, update the hourly table and return the labels."""
    inputs = Inputs(spark, data_dir)
    scorer = training.train_and_save(inputs.examples, inputs.work / "model")
    labels_dir = inputs.work / "labels"
    stream = inputs.stream("comment_topic")
    run = inputs.backlog_run("comment_topic")
    start_labelling(stream, scorer, labels_dir, run.part("labels")).wait()

    labelled_stream = spark.readStream.schema(LABELLED_MESSAGE_SCHEMA).parquet(
        labels_dir.path
    )
    start_hourly_aggregation(
        labelled_stream, open_hourly_table(inputs.work / "hourly"), run.part("totals")
    ).wait()
    labelled_df = spark.read.schema(LABELLED_MESSAGE_SCHEMA).parquet(labels_dir.path)
    return labelled_df.select(
        "msg_id", utc_hour("event_time").alias("date"), "subreddit", "label"
    )


def transformer_stance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every message with the argmax of the saved fine-tuned transformer's logits."""
    inputs = Inputs(spark, data_dir)
    scorer = load_scorer(inputs, TRANSFORMER)
    logit_cols = score_columns("logit", scorer.labels)
    return parse_and_label_messages(inputs.log, scorer).select(
        "msg_id", *logit_cols, "class_id", "label"
    )


def discussion_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit themes to the on-topic threads and report volume and stance distribution per theme."""
    inputs = Inputs(spark, data_dir)
    on_topic_posts = flag_on_topic_posts(inputs.posts, inputs.gate).filter("on_topic")
    posts = materialize(on_topic_posts.select("link_id", "title", "selftext"))
    fitted_themes = themes.fit_themes(posts, inputs.comments, inputs.gate.stop_words)
    return themes.build_theme_report(fitted_themes, inputs.labelled_archive)
