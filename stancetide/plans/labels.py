"""Queries for labelling comments with the saved models and evaluating those models."""

from pyspark.sql import DataFrame, SparkSession

from stancetide.functions.prompts import request_text
from stancetide.operators import evaluation, model_inputs
from stancetide.operators.labelling import score_columns
from stancetide.plans.inputs import Inputs
from stancetide.sources.scratch import store


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier input text for each comment message."""
    messages = Inputs(spark, data_dir).messages
    return model_inputs.with_model_input(messages).select("msg_id", "post", "text")


def label_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon scores and stance label for each comment message."""
    inputs = Inputs(spark, data_dir)
    score_cols = score_columns("score", inputs.lexicon.labels)
    return inputs.labelled.select("msg_id", *score_cols, "class_id", "label")


def label_archived_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every archived comment in its thread context, and return the stored labels."""
    inputs = Inputs(spark, data_dir)
    return store(inputs.labelled_archive, inputs.work / "labelled_comments")


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode model inputs as uncased subword ids and attention masks, truncated to 512 tokens."""
    inputs = Inputs(spark, data_dir)
    return model_inputs.with_encoding(inputs.messages, inputs.encoder).select(
        "msg_id", "input_ids", "attention_mask", "pieces", "truncated"
    )


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per community how often long posts cause the comment text to be truncated."""
    inputs = Inputs(spark, data_dir)
    return model_inputs.audit_truncation(inputs.messages, inputs.encoder)


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subword model's logits and prediction for each (title, post, comment) request."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.read("stance_examples").select(
        "example_id", request_text().alias("text")
    )
    logit_cols = score_columns("logit", inputs.subword_model.labels)
    return evaluation.predict(requests, inputs.subword_model).select(
        "example_id", *logit_cols, "class_id", "prediction"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subword model's confusion matrix on the labelled examples."""
    inputs = Inputs(spark, data_dir)
    return evaluation.confusion_matrix(
        evaluation.predict(inputs.examples, inputs.subword_model)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subword model's precision, recall, F1 and accuracy on the labelled examples."""
    inputs = Inputs(spark, data_dir)
    predictions = evaluation.predict(inputs.examples, inputs.subword_model)
    return evaluation.classification_report(predictions)


def scorer_accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the lexicon scorer and the subword model by input length."""
    inputs = Inputs(spark, data_dir)
    return model_inputs.compute_accuracy_by_length(
        inputs.examples, inputs.lexicon, inputs.subword_model
    )


def context_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often including the post and parent text changes a comment's label."""
    inputs = Inputs(spark, data_dir)
    return model_inputs.measure_context_effect(inputs.messages, inputs.lexicon)


def corrected_stance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stance counts per community, corrected for the lexicon scorer's error rates."""
    inputs = Inputs(spark, data_dir)
    predictions = evaluation.predict(inputs.examples, inputs.lexicon)
    return evaluation.compute_corrected_shares(inputs.hourly, predictions)


def daily_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subword model's daily confidence and agreement rate with the lexicon scorer."""
    inputs = Inputs(spark, data_dir)
    return model_inputs.compute_daily_model_health(
        inputs.messages, inputs.lexicon, inputs.subword_model
    )
