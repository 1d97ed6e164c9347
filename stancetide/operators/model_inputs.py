"""Build model inputs and measure how input length and context affect predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.columns import (
    bucket_label,
    evaluate_once,
    array_argmax,
    name_at,
)
from stancetide.functions.prompts import context_text, message_text, request_text
from stancetide.functions.times import utc_day
from stancetide.models.scorer import Scorer
from stancetide.models.subwords import SubwordEncoder, SubwordScorer
from stancetide.operators.labelling import classify, label_messages

# Lower bound of each length bucket, in tokens. An extra final bucket holds truncated texts.
LENGTH_BUCKETS = (0, 65, 129, 257)


def with_model_input(messages: DataFrame) -> DataFrame:
    """Add `post`, the context of each comment message, and `text`, the full model input."""
    return messages.withColumns({"post": context_text(), "text": message_text()})


def with_encoding(messages: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Tokenize messages with a body, adding `input_ids`, `attention_mask`, `pieces`, `truncated`."""
    return (
        _drop_null_bodies(messages)
        .withColumn("encoded", encoder.encode(message_text()))
        .select(*messages.columns, "encoded.*")
        .withColumn("attention_mask", F.array_repeat(F.lit(1), F.size("input_ids")))
        .withColumn("truncated", F.col("pieces") > encoder.capacity)
    )


def audit_truncation(messages: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Measure, per subreddit, how much comment text is truncated when preceded by its context."""
    prompt_prefix = request_text("submission_title", context_text(), F.lit(""))
    token_counts = _drop_null_bodies(messages).select(
        "subreddit",
        encoder.count_pieces(prompt_prefix).alias("lead"),
        encoder.count_pieces(F.col("body")).alias("own"),
    )
    prefix_tokens = F.col("lead")
    body_tokens = F.col("own")
    retained_tokens = F.least(
        body_tokens, F.greatest(encoder.capacity - prefix_tokens, F.lit(0))
    )
    return token_counts.groupBy("subreddit").agg(
        F.count("*").alias("messages"),
        F.count_if(prefix_tokens + body_tokens > encoder.capacity).alias(
            "truncated_messages"
        ),
        F.count_if((body_tokens > 0) & (retained_tokens == 0)).alias("lost_comments"),
        F.sum(body_tokens).alias("body_pieces"),
        F.sum(retained_tokens).alias("kept_body_pieces"),
    )


def compute_accuracy_by_length(
    examples: DataFrame, lexicon: Scorer, model: SubwordScorer
) -> DataFrame:
    """Count two scorers' correct predictions and agreements on valid examples, by length bucket."""
    predictions = _with_lexicon_and_model_labels(
        examples, F.col("text"), lexicon, model
    )
    lexicon_label = F.col("label")
    model_label = F.col("model_label")
    lexicon_correct = lexicon_label == F.col("truth")
    model_correct = model_label == F.col("truth")
    length_bucket = bucket_label(
        "model.pieces", (*LENGTH_BUCKETS, model.encoder.capacity + 1)
    )
    return predictions.groupBy(length_bucket.alias("band")).agg(
        F.count("*").alias("examples"),
        F.count_if(lexicon_correct).alias("lexicon_correct"),
        F.count_if(model_correct).alias("model_correct"),
        F.count_if(lexicon_correct & model_correct).alias("both_correct"),
        F.count_if(lexicon_label == model_label).alias("agreements"),
    )


def measure_context_effect(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Cross-tabulate the labels predicted with context against those from the body alone."""
    empty_text = F.lit("")
    body_only_prompt = request_text(
        empty_text, context_text(empty_text, empty_text), "body"
    )
    body_predictions = classify(_drop_null_bodies(messages), body_only_prompt, scorer)
    group_total = F.sum("messages").over(Window.partitionBy("has_parent"))
    return (
        label_messages(
            body_predictions.withColumnRenamed("label", "body_label"), scorer
        )
        .groupBy(
            F.col("parent_content").isNotNull().alias("has_parent"),
            "label",
            "body_label",
        )
        .agg(F.count("*").alias("messages"))
        .withColumn("share", F.col("messages") / group_total)
    )


def compute_daily_model_health(
    messages: DataFrame, lexicon: Scorer, model: SubwordScorer
) -> DataFrame:
    """Compute drift metrics that need no ground truth, per UTC day, for messages with a body.

    The metrics are the truncation rate, the mean margin between the top two logits, and the
    agreement rate with a second scorer.
    """
    sorted_logits = F.sort_array("model.scores", asc=False)
    return (
        _with_lexicon_and_model_labels(
            _drop_null_bodies(messages), message_text(), lexicon, model
        )
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            _fraction_where(F.col("model.pieces") > model.encoder.capacity).alias(
                "truncated_share"
            ),
            F.avg(sorted_logits[0] - sorted_logits[1]).alias("mean_margin"),
            _fraction_where(F.col("label") == F.col("model_label")).alias("agreement"),
        )
    )


def _with_lexicon_and_model_labels(
    df: DataFrame, text: Column, lexicon: Scorer, model: SubwordScorer
) -> DataFrame:
    return (
        classify(df, text, lexicon)
        .withColumn("model", evaluate_once(model.assess(text)))
        .withColumn("model_label", name_at(array_argmax("model.scores"), model.labels))
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def _drop_null_bodies(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("body").isNotNull())
