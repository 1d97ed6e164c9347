"""Batch queries that compute hourly totals and correct the stored hourly table."""

from pyspark.sql import DataFrame, SparkSession

from stancetide.operators import maintenance
from stancetide.operators.hourly import (
    aggregate_hourly_totals,
    parse_and_label_messages,
)
from stancetide.operators.labelling import label_messages
from stancetide.operators.messages import with_float32_time
from stancetide.operators.topic import TopicFilter
from stancetide.plans.inputs import Inputs
from stancetide.sources.keyed_table import open_hourly_table
from stancetide.streaming.stance_job import start_hourly_stance


def hourly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comments and upvotes by UTC hour, community and stance over the full log."""
    return Inputs(spark, data_dir).hourly


def hourly_stance_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the hourly totals of a consumer that parses epoch seconds as 32-bit floats."""
    inputs = Inputs(spark, data_dir)
    return aggregate_hourly_totals(
        label_messages(with_float32_time(inputs.messages), inputs.lexicon)
    )


def literal_gate_hourly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw feed by hour with unstemmed keywords, float32 times and the subword model.

    Use this to validate the table written by a deployment with the same configuration.
    """
    inputs = Inputs(spark, data_dir)
    topic_filter = TopicFilter.from_tables(inputs, stem_keywords=False)
    return aggregate_hourly_totals(
        with_float32_time(inputs.feed.labelled(topic_filter, inputs.subword_model))
    )


def backfill_hourly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw dumps in batch, upsert into the live table, and return the table."""
    inputs = Inputs(spark, data_dir)
    totals = aggregate_hourly_totals(inputs.feed.labelled(inputs.gate, inputs.lexicon))
    return maintenance.backfill(inputs.stored_hourly, totals)


def relabel_hourly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored table from lexicon to subword model labels, and return the changes."""
    inputs = Inputs(spark, data_dir)
    totals = aggregate_hourly_totals(
        parse_and_label_messages(inputs.log, inputs.subword_model)
    )
    return maintenance.relabel(inputs.stored_hourly, totals)


def repair_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log day by day, repair rows that missed late data, and return the corrections."""
    inputs = Inputs(spark, data_dir)
    table = open_hourly_table(inputs.work / "hourly")
    inputs.replay_daily(
        "comment_topic",
        lambda stream, options: start_hourly_stance(
            stream, inputs.lexicon, table, options
        ),
    )
    return maintenance.repair(table, inputs.hourly)
