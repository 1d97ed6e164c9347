"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as a reference."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stancetide.llm import queries
from stancetide.llm.sentence_pieces import _PieceCodec, decode_pieces, encode_pieces
from stancetide.llm.tokenizer_files import resolve_tokenizer_path
from stancetide.llm.viterbi import Segmenter
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def byte_pair_model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture
def variant(byte_pair_model, tmp_path):
    """Return a function that writes a modified copy of the sample model."""

    def write_variant(modify_model):
        model = sentencepiece_model_pb2.ModelProto.FromString(
            byte_pair_model.read_bytes()
        )
        modify_model(model)
        (path := tmp_path / "variant.model").write_bytes(model.SerializeToString())
        return path

    return write_variant


def unchanged(model) -> None:
    pass


def as_unigram(model) -> None:
    """Convert to a unigram model with synthetic integer scores, which sum exactly and produce many ties."""
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id % 3


def without_byte_fallback(model) -> None:
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]


def test_query_matches_sentencepiece(spark, corpus_dir, corpus_sql, byte_pair_model):
    reference_tokenizer = SentencePieceProcessor(model_file=str(byte_pair_model))
    doc_ids, texts = zip(
        *collect_sorted_rows(corpus_sql("SELECT doc_id, text FROM documents"))
    )
    result = queries.document_pieces(spark, corpus_dir)
    assert collect_sorted_rows(result) == [
        (doc_id, piece_ids, True, len(piece_ids))
        for doc_id, piece_ids in zip(doc_ids, reference_tokenizer.encode([*texts]))
    ]


@pytest.mark.parametrize("change", [unchanged, as_unigram, without_byte_fallback])
def test_edge_case_texts_match_sentencepiece(spark, variant, change):
    rng = random.Random(0)
    model_path = variant(change)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b ▁",
        " " * 41 + "x" + " " * 19,
        "=" * 99,
        "unbroken" * 20_000,
    ]
    texts += ["".join(rng.choices("  aaeelnst\r\n-é𝔘", k=60)) for _ in range(300)]
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), model_path)
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(
        [text or "" for text in texts]
    )
    assert collect_sorted_rows(encoded_df.select("doc_id", "piece_ids")) == list(
        enumerate(expected)
    )


def test_encode_decode_round_trips_all_rows(spark, byte_pair_model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "nameless"), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows), "piece_ids")
    encoded_df = encode_pieces(docs, byte_pair_model, verify=True)
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    decoded_df = decode_pieces(encoded_df.drop("text"), byte_pair_model).filter(
        "round_trip"
    )
    assert collect_sorted_rows(decoded_df["doc_id", "text"]) == collect_sorted_rows(
        docs["doc_id", "text"].fillna("")
    )


def test_decodes_edge_case_ids(spark, byte_pair_model):
    piece_id_lists = [None, [], [1, 2], [None], [-1, 32_000], [3 + 0xFF]]
    df = spark.createDataFrame(
        enumerate(piece_id_lists), "number int, piece_ids array<long>"
    )
    texts = [row[-1] for row in collect_sorted_rows(decode_pieces(df, byte_pair_model))]
    assert texts == ["", "", "", "⁇ ", "⁇  ⁇ ", "�"]


def test_common_prefix_is_scored_once():
    segmenter = Segmenter(
        dict.fromkeys([*"adeklsw", "walk", "ed"], -1.0), byte_pair=False
    )
    calls = []
    original_best_step = segmenter._best_step
    segmenter._best_step = lambda *args: calls.append(1) or original_best_step(*args)
    segmentations = list(segmenter.cut_sorted(["walk", "walked", "walks"]))
    assert segmentations == [["walk"], ["walk", "ed"], ["walk", "s"]]
    assert len(calls) == len("walk" + "ed" + "s")


@pytest.mark.parametrize("recent_bytes", [0, 40, 1 << 20])
def test_word_cache_does_not_change_piece_ids(byte_pair_model, recent_bytes):
    rng = random.Random(1)
    reference_tokenizer = SentencePieceProcessor(model_file=str(byte_pair_model))
    codec = _PieceCodec(byte_pair_model.read_bytes(), recent_bytes)
    for length in [0, 80, 80, 0, 5, 300, 80]:
        texts = ["".join(rng.choices("  aenst\né", k=length)) for _ in range(20)]
        assert codec.encode(pa.array(texts)).to_pylist() == reference_tokenizer.encode(
            texts
        )
        assert len("".join(codec._recent_words.to_pylist()).encode()) <= recent_bytes


def test_cached_word_is_not_segmented_again(byte_pair_model):
    codec = _PieceCodec(
        byte_pair_model.read_bytes(), recent_bytes=len("▁owl▁bee".encode())
    )
    cache_misses = []
    original_cut_sorted = codec._segmenter.cut_sorted
    codec._segmenter.cut_sorted = lambda words: cache_misses.append(
        words
    ) or original_cut_sorted(words)
    for text in ["owl bee owl", "owl elk", "bee elk owl"]:
        codec.encode(pa.array([text]))
    assert cache_misses == [["▁bee", "▁owl"], ["▁elk"], ["▁bee"]]


def test_rejects_model_with_multi_word_pieces(spark, variant):
    with pytest.raises(ValueError, match="spans two words"):
        encode_pieces(
            documents(spark, []), variant(lambda model: model.pieces.add(piece="▁of▁a"))
        )


def test_empty_input_and_null_text(spark, byte_pair_model):
    assert encode_pieces(documents(spark, []), byte_pair_model).isEmpty()
    encoded_df = encode_pieces(
        documents(spark, {1: None}), byte_pair_model, verify=True
    )
    assert collect_sorted_rows(encoded_df["piece_ids", "n_pieces", "round_trip"]) == [
        ([], 0, True)
    ]
