"""Tests for model input, subword encoding and labelling with the saved models."""

import random
import tracemalloc
from itertools import batched

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import BertWordPieceTokenizer

from stancetide.functions.prompts import message_text
from stancetide.models.onnx_model import OnnxScorer
from stancetide.models.subwords import SubwordEncoder, SubwordScorer
from stancetide.operators.evaluation import predict
from stancetide.operators.labelling import classify, label_archive, label_messages
from stancetide.operators.model_inputs import compute_accuracy_by_length
from stancetide.schemas import (
    COMMENT_MESSAGE_SCHEMA,
    RAW_COMMENT_SCHEMA,
    RAW_POST_SCHEMA,
    VOCABULARY_ENTRY_SCHEMA,
)
from tests.builders import (
    VOCABULARY,
    make_edge_case_tables,
    make_df,
    make_lexicon_scorer,
)
from tests.comparing import collect_sorted_rows
from tests.test_onnx import build_summing_model

PIECE_IDS = {row["piece"]: row["piece_id"] for row in VOCABULARY}


def make_text_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, text string")


def test_message_text_defaults_null_context_to_empty_and_propagates_null_body(spark):
    full_message = {
        "submission_title": "T",
        "submission_text": "P",
        "parent_content": "R",
        "body": "B",
    }
    messages_df = make_df(
        spark,
        [full_message, {"body": ""}, full_message | {"body": None}],
        COMMENT_MESSAGE_SCHEMA,
    )
    assert collect_sorted_rows(messages_df.select(message_text())) == [
        (None,),
        ("title of the post: \npost: . \ncomment: ",),
        ("title of the post: T\npost: P. R\ncomment: B",),
    ]


def test_classify_picks_first_max_score_and_accepts_custom_labels(spark):
    df = make_text_df(
        spark, "Agreed, never", "unknown words", "NEVER never perhaps", None
    )
    labelled_df = classify(
        df, F.col("text"), make_lexicon_scorer(spark), labels=["calm", "yes", "no"]
    )
    assert collect_sorted_rows(labelled_df.drop("text")) == [
        (0, [0, 1, 1], 1, "yes"),
        (1, [0, 0, 0], 0, "calm"),
        (2, [2, -2, 4], 2, "no"),
        (3, None, None, "unlabelled"),
    ]


def test_classify_rejects_label_count_mismatch(spark):
    with pytest.raises(ValueError, match="3 classes"):
        classify(
            make_text_df(spark, "x"),
            F.col("text"),
            make_lexicon_scorer(spark),
            labels=["yes", "no"],
        )


def test_additive_scoring_matches_full_text_scoring(spark):
    tables = make_edge_case_tables(seed=2)
    comments_df = make_df(spark, tables["raw_comments"], RAW_COMMENT_SCHEMA)
    posts_df = make_df(spark, tables["raw_submissions"], RAW_POST_SCHEMA)
    additive_scorer = make_lexicon_scorer(spark)
    full_text_scorer = make_lexicon_scorer(spark)
    full_text_scorer.additive = False
    assert collect_sorted_rows(
        label_archive(comments_df, posts_df, additive_scorer)
    ) == collect_sorted_rows(label_archive(comments_df, posts_df, full_text_scorer))


def test_batch_encoding_matches_reference_tokenizer():
    rng = random.Random(0)
    fragments = [
        *"Velmar velma CAFÉ never ! - $ 石 渠 q 🙂".split(),
        "a" * 100,
        "e\u0301",
    ]
    fragments += "    \n\t\r\x0b\x0c\x00\x85\u00a0\u200b\u2028\ufffd"
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    encoder = SubwordEncoder(list(PIECE_IDS), list(PIECE_IDS.values()), max_length=16)
    reference_tokenizer = BertWordPieceTokenizer(
        {piece: index for index, piece in enumerate(PIECE_IDS)}
    )
    untruncated_ids = [
        encoding.ids for encoding in reference_tokenizer.encode_batch(samples)
    ]

    batch = encoder.batch_encoder()(pa.array(["skipped", *samples]).slice(1))

    actual_ids = [
        batch.positions[start:end].tolist()
        for start, end in zip(batch.bounds, batch.bounds[1:])
    ]
    assert actual_ids == [ids[:-1][:15] + ids[-1:] for ids in untruncated_ids]
    assert batch.uncut_lengths.tolist() == [len(ids) - 2 for ids in untruncated_ids]


def test_subword_scorer_averages_over_truncated_input(spark):
    model = SubwordScorer(
        make_df(spark, VOCABULARY, VOCABULARY_ENTRY_SCHEMA), max_length=4
    )
    df = make_text_df(spark, "agreed perhaps never never never", "", None)
    assert collect_sorted_rows(
        classify(df, F.col("text"), model).select("number", "scores", "label")
    ) == [
        (0, [0.5, 0.5, -0.25], "neutral"),
        (1, [0.0, 0.0, 0.0], "neutral"),
        (2, None, "unlabelled"),
    ]


def test_encoder_rejects_vocabulary_missing_special_tokens():
    with pytest.raises(ValueError, match=r"\[SEP\]"):
        SubwordEncoder(["[UNK]", "[CLS]"], [0, 1])


@pytest.fixture
def frugal_model(spark) -> SubwordScorer:
    """Return a subword scorer that raises MemoryError when tokenizing a batch over 500 kB."""

    class SizeLimitedEncoder(SubwordEncoder):
        def batch_encoder(self):
            encode_batch = SubwordEncoder.batch_encoder(self)

            def encode_with_size_limit(batch):
                if batch.nbytes > 500_000:
                    raise MemoryError(f"{batch.nbytes} bytes at once")
                return encode_batch(batch)

            return encode_with_size_limit

    model = SubwordScorer(make_df(spark, VOCABULARY, VOCABULARY_ENTRY_SCHEMA))
    model.encoder = SizeLimitedEncoder(model.encoder.pieces, model.encoder.piece_ids)
    return model


def test_label_messages_encodes_long_texts_in_small_batches(spark, frugal_model):
    bodies = {"for": "agreed " * 1000, "against": "never " * 1000, "unlabelled": None}
    rows = [{"id": label, "body": body} for label, body in bodies.items()] * 100
    labelled_df = label_messages(
        make_df(spark, rows, COMMENT_MESSAGE_SCHEMA).coalesce(1), frugal_model
    )
    assert collect_sorted_rows(labelled_df["id", "label"]) == sorted(
        (row["id"], row["id"]) for row in rows
    )


def test_accuracy_by_length_encodes_long_texts_in_small_batches(spark, frugal_model):
    rows = [("agreed " * 2000, "for"), ("never", "for")] * 100
    examples_df = spark.createDataFrame(rows, "text string, truth string").coalesce(1)
    accuracy_df = compute_accuracy_by_length(
        examples_df, make_lexicon_scorer(spark), frugal_model
    )
    assert collect_sorted_rows(accuracy_df) == [
        ("0-64", 100, 0, 0, 0, 100),
        ("511+", 100, 100, 100, 100, 100),
    ]


def test_scores_are_independent_of_batch_boundaries(spark, frugal_model):
    samples = ["agreed never " * 1000, None, "", "perhaps"]
    baseline_rows = collect_sorted_rows(
        predict(make_text_df(spark, *samples), frugal_model)["number", "scores"]
    )
    batched_df = predict(make_text_df(spark, *samples * 100).coalesce(1), frugal_model)
    expected = [(i, baseline_rows[i % 4][1]) for i in range(400)]
    assert collect_sorted_rows(batched_df["number", "scores"]) == expected


def test_onnx_scorer_encodes_long_texts_in_small_batches(spark, frugal_model):
    model = OnnxScorer(
        spark,
        build_summing_model(frugal_model.weights),
        frugal_model.encoder.numbered(),
    )
    samples = ["agreed " * 2000, None, "", "never perhaps"]
    scores = [[0.0, 1020.0, -510.0], None, [0.0, 0.0, 0.0], [2.0, -1.0, 2.0]]
    scored_df = predict(make_text_df(spark, *samples * 100).coalesce(1), model)
    expected = [(i, scores[i % 4]) for i in range(400)]
    assert collect_sorted_rows(scored_df["number", "scores"]) == expected


def measure_retained_bytes(encoder: SubwordEncoder, words: list[str]) -> int:
    """Return the bytes of Python memory a task retains after encoding the given words."""
    batches = [pa.array([" ".join(chunk)]) for chunk in batched(words, 1000)]
    encode_batch = encoder.batch_encoder()
    encode_batch(batches[0])
    tracemalloc.start()
    try:
        for batch in batches:
            encode_batch(batch)
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()


def test_encoder_memory_stays_bounded_as_distinct_words_grow():
    encoder = SubwordEncoder(list(PIECE_IDS), list(PIECE_IDS.values()))
    words = [f"q{i:06}" for i in range(150_000)]
    subset_bytes, full_bytes = (
        measure_retained_bytes(encoder, sample) for sample in (words[:50_000], words)
    )
    assert full_bytes < min(1.2 * subset_bytes, 10_000_000)


def test_encoder_cache_uses_few_bytes_per_token():
    ideographs = [chr(0x4E00 + offset) for offset in range(3000)]
    encoder = SubwordEncoder(["[UNK]", "[CLS]", "[SEP]", *ideographs], range(3003))
    rng = random.Random(0)
    # Synthetic phrases without spaces, in which every character is a token.
    words = ["".join(rng.choices(ideographs, k=40)) for _ in range(5000)]
    assert measure_retained_bytes(encoder, words) < 15 * 40 * len(words)


@pytest.mark.parametrize("samples", [[], [None], ["", " \n "]])
def test_empty_inputs_encode_to_special_tokens_only(samples):
    encode_batch = SubwordEncoder(["[UNK]", "[CLS]", "[SEP]"], range(3)).batch_encoder()
    batch = encode_batch(pa.array(samples, pa.string()))
    assert batch.positions.tolist() == [1, 2] * len(samples)
    assert batch.uncut_lengths.tolist() == [0] * len(samples)
