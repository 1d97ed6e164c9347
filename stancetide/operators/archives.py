"""Archive tables that hold the latest version of each comment or post, regardless of load order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.prompts import topic_text
from stancetide.operators.rows import latest_copies
from stancetide.operators.topic import TopicFilter
from stancetide.schemas import (
    BOOLEAN,
    INT,
    RAW_COMMENT_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import KeyedTable

_POST_FIELDS = build_schema(
    title=STRING, selftext=STRING, subreddit=STRING, ups=INT, num_comments=INT
)
ARCHIVED_POST_SCHEMA = build_schema(
    build_schema(id=STRING),
    _POST_FIELDS,
    on_topic=BOOLEAN,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)


class CommentArchive(KeyedTable):
    """One row per comment. Only a version fetched later replaces a row, overwriting all columns."""

    rebalanced = False

    def __init__(self, folder: Folder):
        super().__init__(folder, RAW_COMMENT_SCHEMA, ["id"])

    def load(self, comments: DataFrame) -> None:
        """Upsert fetched comments. The load is idempotent."""
        self.upsert(latest_copies(comments))

    def current(self, column: str) -> Column:
        """Return an aggregate expression for the column's value in the latest version."""
        return F.max_by(column, "retrieved_at")


class PostArchive(KeyedTable):
    """One row per post, with its topic flag and the times it was first and last fetched."""

    rebalanced = False

    def __init__(self, folder: Folder):
        super().__init__(folder, ARCHIVED_POST_SCHEMA, ["id"])

    def load(self, posts: DataFrame, topic_filter: TopicFilter) -> None:
        """Upsert fetched posts. The load is idempotent."""
        merge_columns = [*_POST_FIELDS.names, "first_seen", "last_seen"]
        latest_df = (
            posts.withColumns(
                dict.fromkeys(["first_seen", "last_seen"], F.col("retrieved_at"))
            )
            .groupBy("id")
            .agg(*(self.current(name).alias(name) for name in merge_columns))
        )
        self.upsert(topic_filter.apply(latest_df, topic_text()))

    def current(self, column: str) -> Column:
        """Return an aggregate expression: the minimum for `first_seen`, otherwise the latest value."""
        return (
            F.min(column) if column == "first_seen" else F.max_by(column, "last_seen")
        )
