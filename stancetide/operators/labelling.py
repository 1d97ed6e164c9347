"""Stance classification with any scorer. Scorer errors fail the job instead of becoming labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import (
    evaluate_once,
    array_argmax,
    name_at,
    sum_vectors,
)
from stancetide.functions.prompts import message_text, request_text, topic_text
from stancetide.models.scorer import ColumnScorer, RenamedScorer, Scorer
from stancetide.operators.context import (
    TextContext,
    build_parent_lookup,
    build_post_lookup,
)
from stancetide.operators.rows import latest_copies
from stancetide.operators.skew import HotKeys
from stancetide.sources.scratch import materialize
from stancetide.stances import UNLABELLED

LABELLED_COMMENT_COLUMNS = ("id", "link_id", "parent_id", "subreddit", "author", "ups")


def classify(
    df: DataFrame, text: Column, scorer: Scorer, labels: Sequence[str] | None = None
) -> DataFrame:
    """Score `text` and add `scores`, the highest-scoring `class_id` and its `label`.

    `labels` overrides the scorer's class names. Null text has no scores and is 'unlabelled'.
    """
    if labels is not None:
        scorer = RenamedScorer(scorer, labels)
    return _with_predicted_label(scorer.with_scores(df, text), scorer.labels)


def label_messages(
    messages: DataFrame, scorer: Scorer, labels: Sequence[str] | None = None
) -> DataFrame:
    """Classify comment messages using their body and embedded thread context."""
    return classify(messages, message_text(), scorer, labels)


def score_columns(prefix: str, labels: Sequence[str]) -> list[Column]:
    """Expand the `scores` array into one column per label, named `<prefix>_<label>`."""
    return [
        F.get("scores", index).alias(f"{prefix}_{name}")
        for index, name in enumerate(labels)
    ]


def label_count_aggregates(labels: Sequence[str]) -> dict[str, Column]:
    """Return a row count aggregate for each label, keyed by `<label>_comments`."""
    return {
        f"{label}_comments": F.count_if(F.col("label") == label) for label in labels
    }


class ContextLabeller(TextContext):
    """Labels fetched comments after they have been joined to their parent and post context."""

    def __init__(self, scorer: Scorer):
        self.scorer = scorer

    def label(self, comments: DataFrame) -> DataFrame:
        """Add `scores`, `class_id` and `label`."""
        return label_messages(comments, self.scorer)


class AdditiveLabeller(ContextLabeller):
    """Labeller for additive scorers that scores texts before the joins and sums the scores after.

    The joins then shuffle small score vectors instead of text, and a long post is scored once
    rather than once per comment.
    """

    scorer: ColumnScorer

    def own(self, comments: DataFrame) -> DataFrame:
        """Replace each comment's `body` with its scores, `own_scores`."""
        return comments.withColumn(
            "own_scores", self.scorer.scores(F.col("body"))
        ).drop("body")

    def parents(self, comments: DataFrame) -> DataFrame:
        """Build a lookup table of scores for each parent comment's body."""
        return build_parent_lookup(comments, parent_scores="own_scores")

    def threads(self, posts: DataFrame) -> DataFrame:
        """Build a lookup table of scores for each post's title and text."""
        return build_post_lookup(posts, post_scores=self.scorer.scores(topic_text()))

    def label(self, comments: DataFrame) -> DataFrame:
        """Add `scores`, `class_id` and `label`. The sum includes the prompt headings' scores."""
        headings = request_text(F.lit(""), F.lit(""), F.lit(""))
        single_row_df = comments.sparkSession.range(1, numPartitions=1)
        context_scores = F.array_compact(
            F.array("parent_scores", "post_scores", "heading_scores")
        )
        total_scores = sum_vectors(
            F.array_append(context_scores, F.col("own_scores")), len(self.scorer.labels)
        )
        scored = comments.withColumn(
            "heading_scores",
            single_row_df.select(self.scorer.scores(headings)).scalar(),
        ).withColumn("scores", evaluate_once(total_scores))
        return _with_predicted_label(scored, self.scorer.labels)


def create_labeller(scorer: Scorer) -> ContextLabeller:
    """Return the most efficient labeller that the scorer supports."""
    is_additive = isinstance(scorer, ColumnScorer) and scorer.additive
    return AdditiveLabeller(scorer) if is_additive else ContextLabeller(scorer)


def label_archive(comments: DataFrame, posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Label the latest version of each fetched comment, using its post and parent as context.

    A post or parent missing from the archive is treated as empty text.
    """
    labeller = create_labeller(scorer)
    hot_parents, hot_threads = HotKeys.of_each(comments, "parent_id", "link_id")
    latest_comments = latest_copies(comments).select(*LABELLED_COMMENT_COLUMNS, "body")
    prepared_comments = materialize(labeller.own(latest_comments))
    with_parents = hot_parents.lookup(
        prepared_comments, labeller.parents(prepared_comments)
    )
    with_context = hot_threads.lookup(
        with_parents, labeller.threads(latest_copies(posts))
    )
    return labeller.label(with_context).select(*LABELLED_COMMENT_COLUMNS, "label")


def _with_predicted_label(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    class_id = array_argmax("scores")
    label = F.coalesce(name_at(class_id, labels), F.lit(UNLABELLED))
    return scored.withColumns({"class_id": class_id, "label": label})
