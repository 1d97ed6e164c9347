"""Tests for trained models, evaluated on held-out examples."""

import random

import numpy as np
import onnxruntime
import pytest
from pyspark.sql import functions as F

from stancetide.models.loading import load_scorer
from stancetide.models.trained import LOGISTIC, TrainingConfig, train
from stancetide.operators import themes, training
from stancetide.operators.evaluation import predict
from stancetide.operators.hourly import (
    aggregate_hourly_totals,
    parse_and_label_messages,
)
from stancetide.plans import labels, learning
from stancetide.plans.inputs import Inputs
from stancetide.session import session_settings
from stancetide.sources.keyed_table import open_hourly_table
from stancetide.stances import STANCES
from tests.builders import make_edge_case_tables, comment, post, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def sample(spark, sample_tables) -> Inputs:
    return Inputs(spark, str(sample_tables / "sf0.1"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> Inputs:
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=6)
        ),
    )


def compute_accuracy(predictions_df) -> float:
    return predictions_df.agg(
        F.avg((F.col("truth") == F.col("prediction")).cast("int"))
    ).first()[0]


def examples(spark, rows):
    return spark.createDataFrame(rows, "text string, truth string, split_name string")


def test_reloaded_model_is_accurate_and_returns_probabilities(spark, sample):
    predictions_df = learning.train_stance_classifier(spark, sample.data_dir)
    assert compute_accuracy(predictions_df) > 0.75
    rows = collect_sorted_rows(predictions_df)
    assert len(rows) == training.split(sample.examples, training.TEST).count()
    for _, _, prediction, *probabilities in rows:
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        assert prediction == STANCES[probabilities.index(max(probabilities))]


@pytest.mark.parametrize(
    "settings", [TrainingConfig(strength=1.0), TrainingConfig(LOGISTIC, 0.01)], ids=str
)
def test_fits_only_on_training_split_even_with_missing_class(
    spark, awkward, folder, settings
):
    rows = [("yes", "for", "train"), ("no", "against", "train")] * 5
    rows += [("yes", "neutral", "test")] * 50
    training.train_and_save(examples(spark, rows), folder / "model", settings)
    scorer = load_scorer(awkward, (folder / "model").path)
    input_df = spark.createDataFrame([("YES",), ("no",), (None,)], "text string")
    assert scorer.settings == settings
    assert collect_sorted_rows(
        predict(input_df, scorer).select("text", "prediction", F.get("scores", 0))
    ) == [
        (None, "unlabelled", None),
        ("YES", "for", 0.0),
        ("no", "against", 0.0),
    ]


def test_training_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no examples"):
        train(examples(spark, []))


def test_cross_validation_does_not_leak_duplicate_texts_across_folds(spark):
    rng = random.Random(0)
    rows = [(f"common word{i}", rng.choice(STANCES), "train") for i in range(150)] * 5
    (score,) = training.cross_validate(
        examples(spark, rows), [TrainingConfig(strength=0.1)], folds=3
    )
    assert score < 0.45


def test_tuning_evaluates_only_best_candidate_on_test_split(spark, sample):
    rows = learning.tune_stance_classifier(spark, sample.data_dir).collect()
    best = max(rows, key=lambda row: row.cv_macro_f1)
    assert [row.candidate for row in rows] == [1, 2, 3, 4]
    assert len({row.settings for row in rows}) == 4
    assert [row for row in rows if row.chosen] == [best]
    assert [row for row in rows if row.test_accuracy is not None] == [best]
    assert best.test_accuracy > 0.75
    assert best.train_rows + best.test_rows == sample.examples.count()


def test_trained_model_labels_match_in_streaming_and_batch(spark, awkward):
    streamed_df = learning.stream_label_trained_model(spark, awkward.data_dir)
    scorer = train(training.split(awkward.examples, training.TRAIN))
    batch_df = parse_and_label_messages(awkward.log, scorer).select("msg_id", "label")
    assert collect_sorted_rows(
        streamed_df.select("msg_id", "label")
    ) == collect_sorted_rows(batch_df)


def test_word_in_single_example_is_used_as_feature(spark):
    rows = [("rare", "for", "train"), ("unique", "against", "train")]
    predictions_df = predict(examples(spark, rows), train(examples(spark, rows)))
    assert (
        collect_sorted_rows(predictions_df["text", "prediction", "split_name"]) == rows
    )


def test_served_model_mostly_agrees_with_lexicon_and_writes_hourly_totals(
    spark, sample, folder, monkeypatch
):
    monkeypatch.setattr(Inputs, "work", folder)
    streamed_df = learning.stream_label_trained_model(spark, sample.data_dir).select(
        "msg_id", "label"
    )
    messages_df = sample.labelled.withColumnRenamed("label", "truth").join(
        streamed_df, "msg_id"
    )
    with_body_df = messages_df.filter("body IS NOT NULL")
    assert (
        compute_accuracy(with_body_df.withColumnRenamed("label", "prediction")) > 0.55
    )
    assert collect_sorted_rows(
        open_hourly_table(folder / "hourly").read()
    ) == collect_sorted_rows(aggregate_hourly_totals(messages_df))


def test_batched_transformer_inference_matches_single_message_inference(
    spark, sample_tables
):
    inputs = Inputs(spark, str(sample_tables / "sf0.001"))
    model = onnxruntime.InferenceSession(
        bytes(inputs.read("stance_transformer").first().model)
    )
    input_ids_by_msg_id = dict(
        labels.encode_corpus(spark, inputs.data_dir)["msg_id", "input_ids"].collect()
    )
    labelled_rows = collect_sorted_rows(
        learning.transformer_stance_labels(spark, inputs.data_dir)
    )
    assert len(labelled_rows) == inputs.messages.count()
    for msg_id, *logits, class_id, label in labelled_rows:
        if msg_id not in input_ids_by_msg_id:
            assert (*logits, class_id, label) == (None, None, None, None, "unlabelled")
            continue
        vocab_indices = np.searchsorted(
            inputs.encoder.piece_ids, [input_ids_by_msg_id[msg_id]]
        )
        ((expected_logits,),) = model.run(
            None,
            {"input_ids": vocab_indices, "attention_mask": np.ones_like(vocab_indices)},
        )
        assert logits == pytest.approx(expected_logits, abs=1e-4)
        assert (class_id, label) == (np.argmax(logits), STANCES[np.argmax(logits)])


def test_themes_do_not_depend_on_partitioning(spark, sample_tables):
    inputs = Inputs(spark, str(sample_tables / "sf0.001"))
    posts_df = inputs.posts.groupBy(F.concat(F.lit("t3_"), "id").alias("link_id")).agg(
        F.min("title").alias("title"), F.min("selftext").alias("selftext")
    )

    def fit_with_partitions(num_partitions: int) -> list[tuple]:
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_settings(spark, settings):
            comments_df = inputs.comments.repartition(num_partitions)
            return collect_sorted_rows(
                themes.fit_themes(posts_df, comments_df, inputs.stop_words, 4).threads
            )

    baseline = fit_with_partitions(1)
    assert (
        baseline == fit_with_partitions(4)
        and len({theme for _, theme in baseline}) >= 4
    )


def test_themes_separate_threads_with_disjoint_vocabularies(spark, tmp_path):
    rng = random.Random(0)
    words_by_stance = {
        "agreed": "boat dock sail tide net".split(),
        "never": "crop barn plough seed hay".split(),
    }
    posts = [post("off topic", title="Cooking")]
    comments = []
    for post_idx in range(40):
        stance = rng.choice(list(words_by_stance))
        posts.append(post(f"p{post_idx}"))
        for reply_idx in range(300 if post_idx == 0 else 3):
            body = " ".join([stance, *rng.sample(words_by_stance[stance], 3)])
            comments.append(
                comment(
                    f"c{post_idx}-{reply_idx}", link_id=f"t3_p{post_idx}", body=body
                )
            )
    data_dir = write_tables(tmp_path, raw_submissions=posts, raw_comments=comments)

    theme_rows = learning.discussion_themes(spark, data_dir).collect()

    assert sum(theme.threads for theme in theme_rows) == 40
    assert sum(theme.comments for theme in theme_rows) == len(comments)
    for theme in theme_rows:
        assert theme.leaning in (1, -1)
        unrelated_words = words_by_stance["never" if theme.leaning == 1 else "agreed"]
        assert not set(theme.typical_stems.split(", ")) & set(unrelated_words)


def test_thread_without_shared_words_has_no_theme_but_is_counted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_submissions=[post("p1")], raw_comments=[comment("c1")]
    )
    themes_df = learning.discussion_themes(spark, data_dir)
    assert collect_sorted_rows(themes_df.select("theme", "threads", "comments")) == [
        (0, 1, 1)
    ]
