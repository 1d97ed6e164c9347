"""Tests for the conditional random field (CRF) and for the toxicity tagger on held-out texts."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stancetide.llm import queries
from stancetide.llm.crf import SequenceBatch, CrfModel, likelihood_gradient
from stancetide.llm.toxicity import drop_toxic, score_toxicity
from stancetide.llm.toxicity_training import fit_tagger, collect_labelled_sample
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ["snorgle", "blatterwick", "Грумпель"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        insult = rng.choice(INSULTS) if doc_id % 4 == 0 else ""
        rows.append((doc_id, f"{prose(rng, 20)} {insult} {prose(rng, 20)}"))
    return documents(spark, rows), labels(
        spark, [(i, int(i % 4 == 0)) for i in range(200)]
    )


@pytest.fixture(scope="module")
def tagger(corpus):
    return fit_tagger(collect_labelled_sample(*corpus))


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    batch = SequenceBatch(rng.integers(-1, 4, (2, 7)), np.isin(np.arange(7), [0, 4, 5]))
    model = CrfModel(np.append(rng.normal(size=4), 0), rng.normal(size=(2, 2)))
    tag_sequences = np.array(list(product([0, 1], repeat=7)))

    def compute_probabilities(weights, transitions):
        prev_tags = np.where(batch.opens, 0, np.roll(tag_sequences, 1, axis=1))
        emission_scores = tag_sequences @ weights[batch.features].sum(axis=0)
        potentials = np.exp(
            emission_scores + transitions[prev_tags, tag_sequences].sum(axis=1)
        )
        return potentials / potentials.sum()

    base_probs = compute_probabilities(model.weights, model.transitions)
    assert model.marginals(batch) == pytest.approx(base_probs @ tag_sequences)

    deltas = np.append(rng.normal(0, 1e-7, 4), 0), rng.normal(0, 1e-7, (2, 2))
    perturbed_probs = compute_probabilities(
        model.weights + deltas[0], model.transitions + deltas[1]
    )
    gradients = likelihood_gradient(model, batch, tag_sequences[45] == 1)
    predicted_change = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, deltas)
    )
    assert np.log(perturbed_probs[45] / base_probs[45]) == pytest.approx(
        predicted_change, rel=1e-4
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    scored_pdf = (
        queries.toxicity_scores(spark, str(data_dir))
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert scored_pdf.doc_id.is_unique and scored_pdf.score.between(0, 1).all()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    positive_rate_by_label = (
        scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_held_out_labels_are_excluded_from_training(spark, corpus, tmp_path):
    docs, labels_df = corpus
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.where(is_held_out | (F.col("toxic") == 0)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.toxicity_scores(spark, str(tmp_path)).where("score > 0").isEmpty()


def test_span_offsets_are_correct_at_end_of_long_text(spark, tagger):
    clean_text = "😀 é " + prose(random.Random(1), 150_000)
    texts = {1: clean_text, 2: f"{clean_text}, SNORGLE! Calm. (грумпель)"}
    clean_row, toxic_row = (
        score_toxicity(documents(spark, texts), tagger).orderBy("doc_id").collect()
    )
    assert clean_row.score < 0.3 < toxic_row.score and not clean_row.toxic_spans
    span_texts = [
        toxic_row.text[span.start : span.end] for span in toxic_row.toxic_spans
    ]
    assert span_texts == ["SNORGLE", "грумпель"]


def test_edge_case_rows(spark, tagger):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "snorgle"), (3, "snorgle"), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    scores = dict(score_toxicity(docs, tagger).select("text", "score").collect())
    assert scores[None] == scores[""] == 0
    clean_rows = [row for row in collect_sorted_rows(docs) if row[1] != "snorgle"]
    assert collect_sorted_rows(drop_toxic(docs, tagger)) == clean_rows


def test_learns_context_from_span_labels(spark):
    rng, rows, label_rows = random.Random(2), [], []
    for doc_id in range(120):
        start = len(prefix := prose(rng, 5) + " ")
        phrase = ["utter turnip", "utter delight", "boiled turnip"][doc_id % 3]
        rows.append((doc_id, f"{prefix}{phrase} {prose(rng, 5)}"))
        label_rows.append(
            (doc_id, 0, []) if doc_id % 3 else (doc_id, 1, [(start, start + 12)])
        )
    schema = "doc_id long, toxic int, toxic_spans array<struct<start: long, end: long>>"
    labels_df = spark.createDataFrame(label_rows, schema)
    model = fit_tagger(collect_labelled_sample(documents(spark, rows), labels_df))
    test_docs = documents(
        spark, {1: "you utter turnip you", 2: "a boiled turnip is an utter delight"}
    )
    spans_df = score_toxicity(test_docs, model).select(
        "doc_id", "toxic_spans.start", "toxic_spans.end"
    )
    assert collect_sorted_rows(spans_df) == [(1, [4], [16]), (2, [], [])]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, corpus):
    docs, labels_df = corpus
    assert collect_labelled_sample(docs, labels_df, max_rows=7).num_rows == 14
    dirty_labels_df = labels_df.union(
        labels(spark, [(0, 0), (1, None), (None, 1), (999, 1)])
    )
    sample = collect_labelled_sample(
        docs.union(docs).repartition(5), dirty_labels_df, max_bytes=1000
    )
    assert 1000 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 2000
    assert sample.equals(collect_labelled_sample(docs, labels_df, max_bytes=1000))


@pytest.mark.parametrize("rows", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_scores_are_zero_when_no_toxic_words_are_learned(spark, rows):
    docs = documents(spark, {1: "some words", 2: None})
    model = fit_tagger(collect_labelled_sample(docs, labels(spark, rows)))
    assert collect_sorted_rows(score_toxicity(docs, model).select("score")) == [
        (0.0,),
        (0.0,),
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()
