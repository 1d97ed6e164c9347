"""Explicit schemas for every record the library reads. Readers never use schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` and cast them to its types. Raise if a column is missing."""
    return df.selectExpr(*schema.names).to(schema)


RAW_COMMENT_SCHEMA = build_schema(
    id=STRING,
    created_utc=DOUBLE,
    body=STRING,
    author=STRING,
    subreddit_id=STRING,
    subreddit=STRING,
    ups=INT,
    parent_id=STRING,
    link_id=STRING,
    retrieved_at=TIMESTAMP,
)

RAW_POST_SCHEMA = build_schema(
    id=STRING,
    created_utc=DOUBLE,
    title=STRING,
    selftext=STRING,
    author=STRING,
    subreddit_id=STRING,
    subreddit=STRING,
    ups=INT,
    num_comments=INT,
    upvote_ratio=DOUBLE,
    preview=build_schema(
        images=ArrayType(build_schema(source=build_schema(url=STRING)))
    ),
    retrieved_at=TIMESTAMP,
)

# A message as delivered by the broker: offset, arrival time and raw payload.
ENVELOPE_SCHEMA = build_schema(msg_id=BIGINT, published_at=TIMESTAMP, value=BINARY)

COMMENT_MESSAGE_SCHEMA = build_schema(
    timestamp=DOUBLE,
    id=STRING,
    body=STRING,
    author=STRING,
    subreddit_id=STRING,
    subreddit=STRING,
    ups=INT,
    parent_content=STRING,
    submission_text=STRING,
    submission_title=STRING,
)

POST_MESSAGE_SCHEMA = build_schema(
    timestamp=DOUBLE,
    id=STRING,
    title=STRING,
    text=STRING,
    author=STRING,
    subreddit_id=STRING,
    subreddit=STRING,
    ups=INT,
    num_comments=INT,
    upvote_ratio=DOUBLE,
    preview=STRING,
)

HOURLY_KEY = ("date", "subreddit", "label")
HOURLY_STANCE_SCHEMA = build_schema(
    date=TIMESTAMP,
    subreddit=STRING,
    label=STRING,
    comments_count=BIGINT,
    total_ups=BIGINT,
)

STANCE_EXAMPLE_SCHEMA = build_schema(
    example_id=BIGINT,
    title=STRING,
    post=STRING,
    comment=STRING,
    label=STRING,
    split_name=STRING,
)

STANCE_WEIGHTS_SCHEMA = build_schema(
    neutral_weight=INT, for_weight=INT, against_weight=INT
)
LEXICON_ENTRY_SCHEMA = build_schema(build_schema(token=STRING), STANCE_WEIGHTS_SCHEMA)
VOCABULARY_ENTRY_SCHEMA = build_schema(
    build_schema(piece_id=BIGINT, piece=STRING), STANCE_WEIGHTS_SCHEMA
)
