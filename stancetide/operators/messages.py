"""Encode, decode and validate broker messages. Invalid ones are rejected without failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stancetide.functions.columns import evaluate_once
from stancetide.functions.payloads import decode_payload, encode_payload
from stancetide.functions.times import MAX_EPOCH_SECONDS, from_epoch_seconds
from stancetide.operators.rows import get_latest_per_key
from stancetide.schemas import (
    COMMENT_MESSAGE_SCHEMA,
    ENVELOPE_SCHEMA,
    STRING,
    build_schema,
)

# Sort key for broker arrival order; `msg_id` breaks ties.
ARRIVAL_ORDER_COLUMNS = ("published_at", "msg_id")

REJECT_REASONS = MALFORMED, NO_TIME, NO_COMMUNITY = (
    "malformed",
    "no_time",
    "no_community",
)
REJECTED_MESSAGE_SCHEMA = build_schema(ENVELOPE_SCHEMA, reason=STRING)


def encode_messages(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize the `schema` fields of each row into a message `value`."""
    return df.select(encode_payload(schema).alias("value"))


def decode_messages(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize each message into its fields, without validation."""
    return _with_decoded_message(envelopes, schema).select("message.*")


def get_accepted_messages(
    envelopes: DataFrame, schema: StructType = COMMENT_MESSAGE_SCHEMA
) -> DataFrame:
    """Return valid messages, with `value` replaced by the decoded fields and `event_time`."""
    return _filter_accepted(_with_decoded_message(envelopes, schema).drop("value"))


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Like `get_accepted_messages`, but for already decoded records not read from a topic."""
    return _filter_accepted(records.select(F.struct("*").alias("message")))


def get_rejected_messages(
    envelopes: DataFrame, schema: StructType = COMMENT_MESSAGE_SCHEMA
) -> DataFrame:
    """Return invalid messages unchanged, with a `reason`: malformed, no_time or no_community."""
    return (
        _with_decoded_message(envelopes, schema)
        .select(*envelopes.columns, _reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def validate_messages(
    envelopes: DataFrame, schema: StructType = COMMENT_MESSAGE_SCHEMA
) -> DataFrame:
    """Return accepted and rejected messages in one parse, with inapplicable columns set to null."""
    is_accepted = F.col("reason").isNull()
    return (
        _with_decoded_message(envelopes, schema)
        .withColumn("reason", _reject_reason())
        .withColumn("value", F.when(~is_accepted, F.col("value")))
        .withColumn("message", F.when(is_accepted, F.col("message")))
        .transform(_flatten_message)
    )


def with_float32_time(messages: DataFrame) -> DataFrame:
    """Round each accepted message's `event_time` to float32, shifting it by up to 64 seconds.

    Use this to compare against tables whose writer parsed epoch seconds as 32-bit floats.
    """
    return messages.withColumn(
        "event_time", from_epoch_seconds(F.col("timestamp").cast("float"))
    )


def arrival_order() -> Column:
    """Return a struct sort key that orders messages by arrival."""
    return F.struct(*ARRIVAL_ORDER_COLUMNS)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each comment, dropping messages with a null id."""
    return get_latest_per_key(
        messages.filter(F.col("id").isNotNull()), "id", ARRIVAL_ORDER_COLUMNS
    )


def _with_decoded_message(envelopes: DataFrame, schema: StructType) -> DataFrame:
    return envelopes.withColumn(
        "message", evaluate_once(decode_payload("value", schema))
    )


def _filter_accepted(decoded: DataFrame) -> DataFrame:
    return _flatten_message(decoded.filter(_reject_reason().isNull()))


def _flatten_message(decoded: DataFrame) -> DataFrame:
    event_time = from_epoch_seconds("message.timestamp").alias("event_time")
    return decoded.select("*", event_time, "message.*").drop("message")


def _reject_reason() -> Column:
    epoch_seconds = F.col("message.timestamp")
    return (
        F.when(F.col("message").isNull(), MALFORMED)
        .when(
            epoch_seconds.isNull()
            | (epoch_seconds < 0)
            | (epoch_seconds >= MAX_EPOCH_SECONDS),
            NO_TIME,
        )
        .when(F.col("message.subreddit").isNull(), NO_COMMUNITY)
    )
