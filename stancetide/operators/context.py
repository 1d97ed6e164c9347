"""Enrich comments with thread context from their parent comment and post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import ColumnOrName, alias_columns
from stancetide.functions.records import (
    is_reply_to_comment,
    comment_key,
    parent_comment_id,
    post_key,
)
from stancetide.operators.rows import latest_copies
from stancetide.operators.skew import HotKeys


def build_parent_lookup(comments: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Build a lookup table of the given comment columns, keyed by a reply's `parent_id`."""
    return comments.select(comment_key().alias("parent_id"), *alias_columns(columns))


def build_post_lookup(posts: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Build a lookup table of the given post columns, keyed by a comment's `link_id`."""
    return posts.select(post_key().alias("link_id"), *alias_columns(columns))


class TextContext:
    """Builds the lookup tables that enrich a comment with its parent and post text.

    Subclasses may substitute a more compact representation of the text.
    """

    def own(self, comments: DataFrame) -> DataFrame:
        """Prepare comments for the joins. The default returns them unchanged."""
        return comments

    def parents(self, comments: DataFrame) -> DataFrame:
        """Build the parent lookup table from deduplicated comments prepared by `own`."""
        return build_parent_lookup(comments, parent_content="body")

    def threads(self, posts: DataFrame) -> DataFrame:
        """Build the thread lookup table from deduplicated posts."""
        return build_post_lookup(
            posts, submission_title="title", submission_text="selftext"
        )


def with_parent_context(fetched_comments: DataFrame) -> DataFrame:
    """Return the latest record for each comment, with its parent's text and `parent_kind`.

    The kind is 'post' at top level, 'comment' if the parent is archived and 'missing' if not.
    Parents are joined on the unprefixed id to reuse the partitioning from deduplication.
    """
    comments = latest_copies(fetched_comments)
    parents = comments.selectExpr(
        "id AS parent", "body AS parent_content", "true AS found"
    )
    # Top-level comments join to themselves to avoid skew from null join keys.
    join_key = F.coalesce(parent_comment_id(), "id")
    hot_keys = HotKeys.of(fetched_comments.select(join_key.alias("parent")), "parent")
    joined = hot_keys.lookup_apart(comments.withColumn("parent", join_key), parents)
    kind = (
        F.when(~is_reply_to_comment(), "post")
        .when(F.col("found"), "comment")
        .otherwise("missing")
    )
    content = F.when(is_reply_to_comment(), F.col("parent_content")).alias(
        "parent_content"
    )
    return joined.select(*fetched_comments.columns, content, kind.alias("parent_kind"))
