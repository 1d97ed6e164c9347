"""Input text builders for the stance models and the topic filter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancetide.functions.columns import ColumnOrName

# Prompt template fragments. Saved models were trained on exactly this format.
TITLE_HEADING = "title of the post: "
POST_HEADING = "\npost: "
COMMENT_HEADING = "\ncomment: "
CONTEXT_SEPARATOR = ". "


def _null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def context_text(
    post_text: ColumnOrName = "submission_text",
    parent_text: ColumnOrName = "parent_content",
) -> Column:
    """Concatenate the post text and parent comment text into a comment's context. Never null."""
    return F.concat(
        _null_to_empty(post_text), F.lit(CONTEXT_SEPARATOR), _null_to_empty(parent_text)
    )


def request_text(
    title: ColumnOrName = "title",
    post: ColumnOrName = "post",
    comment: ColumnOrName = "comment",
) -> Column:
    """Build the model input for one request. It is null if and only if the comment is null."""
    return F.concat(
        F.lit(TITLE_HEADING),
        _null_to_empty(title),
        F.lit(POST_HEADING),
        _null_to_empty(post),
        F.lit(COMMENT_HEADING),
        comment,
    )


def message_text() -> Column:
    """Build the model input from the columns of a comment message."""
    return request_text("submission_title", context_text(), "body")


def topic_text(
    title: ColumnOrName = "title", text: ColumnOrName = "selftext"
) -> Column:
    """Concatenate a post's title and body, which determine whether its thread is on topic."""
    return F.concat_ws(" ", title, text)
