"""Queries for parsing and auditing the broker's comment message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.operators import audits
from stancetide.operators.messages import REJECTED_MESSAGE_SCHEMA, get_rejected_messages
from stancetide.plans.inputs import Inputs
from stancetide.sources.append_log import AppendLog, generate_entry_name


def parse_comment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages as typed rows with an event time."""
    return Inputs(spark, data_dir).messages.drop("published_at", "timestamp")


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason."""
    inputs = Inputs(spark, data_dir)
    quarantine = AppendLog(inputs.work / "quarantine", REJECTED_MESSAGE_SCHEMA)
    quarantine.append(get_rejected_messages(inputs.log), generate_entry_name())
    return quarantine.read().select(
        "msg_id", "published_at", "reason", F.octet_length("value").alias("value_bytes")
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate comment messages inflate the hourly totals."""
    return audits.audit_duplicate_inflation(Inputs(spark, data_dir).messages)


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each candidate watermark delay could drop as late."""
    return audits.audit_watermark_loss(Inputs(spark, data_dir).messages)
