"""Column expressions for the fields of raw comments and posts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancetide.functions.columns import ColumnOrName, as_column

# Type prefixes in `parent_id` and `link_id`. A comment and a post may share an unprefixed id.
COMMENT_ID_PREFIX = "t1_"
POST_ID_PREFIX = "t3_"

# Wildcard that matches every community, used instead of an explicit list.
ALL_COMMUNITIES = "all"

Communities = Iterable[str] | str


def comment_key(comment_id: ColumnOrName = "id") -> Column:
    """Return the prefixed comment id, which is the join key for a reply's `parent_id`."""
    return F.concat(F.lit(COMMENT_ID_PREFIX), comment_id)


def post_key(post_id: ColumnOrName = "id") -> Column:
    """Return the prefixed post id, which is the join key for a comment's `link_id`."""
    return F.concat(F.lit(POST_ID_PREFIX), post_id)


def is_reply_to_comment(parent_id: ColumnOrName = "parent_id") -> Column:
    """Return whether the parent is a comment rather than the thread's post."""
    return as_column(parent_id).startswith(COMMENT_ID_PREFIX)


def parent_comment_id(parent_id: ColumnOrName = "parent_id") -> Column:
    """Return the unprefixed id of the parent comment, or null for a top-level comment."""
    return F.when(
        is_reply_to_comment(parent_id),
        F.substr(parent_id, F.lit(len(COMMENT_ID_PREFIX) + 1)),
    )


def thread_post_id(link_id: ColumnOrName = "link_id") -> Column:
    """Return the unprefixed id of a comment's post."""
    return F.substr(link_id, F.lit(len(POST_ID_PREFIX) + 1))


def parse_communities(names: Iterable[str]) -> Communities:
    """Parse configured community names. A list containing only 'all' becomes the wildcard."""
    names = tuple(names)
    return (
        ALL_COMMUNITIES
        if {name.lower() for name in names} == {ALL_COMMUNITIES}
        else names
    )


def in_communities(
    communities: Communities, subreddit: ColumnOrName = "subreddit"
) -> Column:
    """Return whether a community is listed, ignoring case. The plain string 'all' matches any."""
    if isinstance(communities, str):
        if communities.lower() == ALL_COMMUNITIES:
            return F.lit(True)
        communities = [communities]
    return F.lower(subreddit).isin(sorted({name.lower() for name in communities}))


def first_preview_url(preview: ColumnOrName = "preview") -> Column:
    """Return the URL of a post's first preview image, or null if any nested field is missing."""
    return F.get(as_column(preview)["images"], 0)["source"]["url"]
