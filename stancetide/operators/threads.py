"""Thread-level analytics: archive coverage, reply tree structure and author reply graphs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.columns import alias_columns
from stancetide.functions.records import is_reply_to_comment, parent_comment_id
from stancetide.functions.times import from_epoch_seconds
from stancetide.operators.context import build_parent_lookup, build_post_lookup
from stancetide.operators.forest import aggregate_descendants, find_roots
from stancetide.operators.graphs import compute_component_sizes, page_rank
from stancetide.operators.labelling import label_count_aggregates
from stancetide.operators.rows import latest_copies
from stancetide.operators.skew import HotKeys
from stancetide.stances import SIDES, STANCES


def compute_thread_coverage(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Report each thread's missing post, missing parents and shortfall from the site's count."""
    hot_parents, hot_threads = HotKeys.of_each(comments, "parent_id", "link_id")
    comments = latest_copies(comments)
    parent_lookup = build_parent_lookup(comments, has_parent=F.lit(True))
    post_lookup = build_post_lookup(
        latest_copies(posts), reported="num_comments", reported_at="retrieved_at"
    )
    counts = (
        hot_threads.lookup(hot_parents.lookup(comments, parent_lookup), post_lookup)
        .groupBy("link_id")
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_reply_to_comment() & F.col("has_parent").isNull()).alias(
                "missing_parents"
            ),
            F.count_if(from_epoch_seconds("created_utc") <= F.col("reported_at")).alias(
                "by_then"
            ),
        )
    )
    return (
        counts.join(post_lookup, "link_id", "full")
        .fillna(0, ["comments", "missing_parents", "by_then"])
        .select(
            "link_id",
            F.col("reported_at").isNotNull().alias("has_post"),
            "comments",
            "missing_parents",
            "reported",
            (F.col("reported") - F.col("by_then")).alias("shortfall"),
        )
    )


def summarize_threads(labelled: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute comment, author and stance counts and stance balance for deduplicated `posts`."""
    size_aggs = {"comments": F.count("*"), "authors": F.count_distinct("author")}
    count_aggs = size_aggs | label_count_aggregates(STANCES)
    totals = labelled.groupBy("link_id").agg(
        *alias_columns(count_aggs), F.sum("ups").alias("total_ups")
    )
    side_columns = [f"{side}_comments" for side in SIDES]
    return (
        build_post_lookup(posts, post_id="id")
        .join(totals, "link_id", "left")
        .drop("link_id")
        .fillna(0, list(count_aggs))
        .withColumn(
            "balance", F.try_divide(F.least(*side_columns), F.greatest(*side_columns))
        )
    )


def compute_reply_stance_matrix(labelled: DataFrame) -> DataFrame:
    """Compute reply count, share and mean upvotes per subreddit, parent label and reply label."""
    parent_lookup = build_parent_lookup(labelled, parent_label="label")
    parent_label_total = F.sum("replies").over(
        Window.partitionBy("subreddit", "parent_label")
    )
    # Pre-aggregate to avoid join skew: only a few rows per parent remain, however many replies it has.
    return (
        labelled.filter(is_reply_to_comment())
        .groupBy("parent_id", "subreddit", F.col("label").alias("reply_label"))
        .agg(
            F.count("*").alias("replies"),
            F.count("ups").alias("rated"),
            F.sum("ups").alias("ups"),
        )
        .join(parent_lookup, "parent_id")
        .groupBy("subreddit", "parent_label", "reply_label")
        .agg(
            F.sum("replies").alias("replies"),
            F.try_divide(F.sum("ups"), F.sum("rated")).alias("mean_ups"),
        )
        .withColumn("share", F.col("replies") / parent_label_total)
    )


def compute_reply_depths(comments: DataFrame) -> DataFrame:
    """Compute each fetched comment's depth and the root comment of its reply tree."""
    # Range partitioning co-locates a thread's comments but still splits one too large for a task.
    sort_columns = ["link_id", "created_utc", "id"]
    nodes = latest_copies(comments).select(
        *sort_columns, parent_comment_id().alias("parent")
    )
    return find_roots(
        nodes.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    )


def aggregate_subtrees(labelled: DataFrame) -> DataFrame:
    """Compute subtree size, height, stance counts and upvotes for each comment with replies."""
    measures = {
        "descendants": F.lit(1),
        **{f"{side}_replies": F.col("label") == side for side in SIDES},
        "descendant_ups": F.coalesce("ups", F.lit(0)),
    }
    nodes = labelled.select(
        "id",
        parent_comment_id().alias("parent"),
        *(value.cast("bigint").alias(name) for name, value in measures.items()),
    )
    size_column, *other_columns = measures
    return (
        aggregate_descendants(nodes, list(measures))
        .join(labelled, "id", "left_semi")
        .selectExpr(
            "id",
            "children AS direct_replies",
            size_column,
            "int(height) AS height",
            *other_columns,
        )
    )


def build_author_reply_edges(comments: DataFrame) -> DataFrame:
    """Return one `author` to `parent_author` edge per reply, excluding nulls and self-replies."""
    authored_comments = latest_copies(comments).filter(F.col("author").isNotNull())
    parent_lookup = build_parent_lookup(authored_comments, parent_author="author")
    return (
        HotKeys.of(comments, "parent_id")
        .lookup(authored_comments.filter(is_reply_to_comment()), parent_lookup, "inner")
        .filter(F.col("author") != F.col("parent_author"))
        .select("link_id", "author", "parent_author")
    )


def compute_author_influence(comments: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each author's PageRank in the reply graph, with replies received and sent."""
    edges = (
        build_author_reply_edges(comments)
        .groupBy(
            F.col("author").alias("source"), F.col("parent_author").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).select(
        F.col("node").alias("author"),
        "score",
        F.col("weight_in").alias("replies_received"),
        F.col("weight_out").alias("replies_sent"),
    )


def find_mutual_reply_components(comments: DataFrame) -> DataFrame:
    """Find the connected components of authors linked by mutual replies within each thread."""

    def build_node_id(author: Column) -> Column:
        return F.struct("link_id", author.alias("author"))

    author = F.col("author")
    parent_author = F.col("parent_author")
    mutual_edges = (
        build_author_reply_edges(comments)
        .groupBy(
            build_node_id(F.least(author, parent_author)).alias("one"),
            build_node_id(F.greatest(author, parent_author)).alias("other"),
        )
        .agg(
            (
                F.bool_or(author < parent_author) & F.bool_or(author > parent_author)
            ).alias("mutual")
        )
        .filter("mutual")
    )
    return compute_component_sizes(mutual_edges).select(
        "smallest.link_id",
        F.col("smallest.author").alias("first_author"),
        F.col("nodes").alias("authors"),
        F.col("edges").alias("pairs"),
    )
