"""Tests for ONNX model serving, using a minimal model built directly from protobuf fields."""

import numpy as np
import onnxruntime
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stancetide.models import onnx_model
from stancetide.models.loading import load_scorer
from stancetide.models.subwords import SubwordEncoder
from stancetide.operators.labelling import classify
from stancetide.schemas import STANCE_WEIGHTS_SCHEMA
from stancetide.sources.tables import TableReader
from tests.builders import VOCABULARY, write_tables
from tests.comparing import collect_sorted_rows

FLOAT, INT64 = 1, 7


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_summing_model(weights: np.ndarray) -> bytes:
    """Build an ONNX model that computes logits by summing the weights of the unmasked input IDs."""

    def make_node(
        op_type: str, inputs: list[str], output: str, *attributes: bytes
    ) -> tuple:
        input_fields = [(1, name) for name in inputs]
        return 1, encode_protobuf(
            *input_fields,
            (2, output),
            (4, op_type),
            *((5, attr) for attr in attributes)
        )

    def make_value_info(name: str, elem_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    dims = [(1, size) for size in weights.shape]
    equation = encode_protobuf((1, "equation"), (4, "bt,btc->bc"), (20, 3))
    graph = encode_protobuf(
        make_node("Gather", ["weights", "input_ids"], "rows"),
        make_node(
            "Cast",
            ["attention_mask"],
            "mask",
            encode_protobuf((1, "to"), (3, FLOAT), (20, 2)),
        ),
        make_node("Einsum", ["mask", "rows"], "logits", equation),
        (2, "sums"),
        (
            5,
            encode_protobuf(
                *dims, (2, FLOAT), (8, "weights"), (9, weights.astype("<f4").tobytes())
            ),
        ),
        (11, make_value_info("input_ids", INT64)),
        (11, make_value_info("attention_mask", INT64)),
        (12, make_value_info("logits", FLOAT)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def make_onnx_scorer(spark, tmp_path, classes: int):
    weights = np.full((VOCABULARY[-1]["piece_id"] + 1, 3), 100.0)
    for row in VOCABULARY[1:]:
        weights[row["piece_id"]] = [row[name] for name in STANCE_WEIGHTS_SCHEMA.names]
    path = tmp_path / "model.onnx"
    path.write_bytes(build_summing_model(weights[:, :classes]))
    return load_scorer(TableReader(spark, write_tables(tmp_path)), str(path))


def test_padding_does_not_affect_scores(spark, tmp_path):
    texts = ["agreed", "never never never perhaps", None, ""]
    df = spark.createDataFrame(
        list(enumerate(texts)), "number int, text string"
    ).coalesce(1)
    labelled_df = classify(
        df, F.col("text"), make_onnx_scorer(spark, tmp_path, classes=3)
    )
    assert collect_sorted_rows(labelled_df.select("number", "scores", "label")) == [
        (0, [0.0, 2.0, -1.0], "for"),
        (1, [2.0, -3.0, 6.0], "against"),
        (2, None, "unlabelled"),
        (3, [0.0, 0.0, 0.0], "neutral"),
    ]


@pytest.fixture
def watched_predictor(monkeypatch):
    """Return a worker-side predictor and a list recording the input shape of each model call.

    The predictor's logits are the counts of "perhaps", "agreed" and "never".
    """
    input_shapes = []
    original_run = onnxruntime.InferenceSession.run

    def spy_run(session, outputs, inputs):
        input_shapes.append(inputs["input_ids"].shape)
        return original_run(session, outputs, inputs)

    monkeypatch.setattr(onnxruntime.InferenceSession, "run", spy_run)
    encoder = SubwordEncoder("perhaps agreed never [UNK] [CLS] [SEP]".split(), range(6))
    predict = onnx_model._load_predictor(
        build_summing_model(np.eye(6, 3)), encoder, 3, batch_size=16
    )
    return lambda texts: predict(np.array(texts, object)).tolist(), input_shapes


def test_long_texts_run_in_smaller_batches_with_same_padding(watched_predictor):
    predict, input_shapes = watched_predictor
    counts = [*range(510, 494, -1), *range(16)]
    assert predict(["never " * count for count in counts]) == [
        [0, 0, count] for count in counts
    ]
    assert input_shapes == [(16, 17), *[(2, 512)] * 8]


def test_texts_truncated_to_same_tokens_are_scored_once(watched_predictor):
    predict, input_shapes = watched_predictor
    suffixes = ["agreed never", "never agreed", "agreed perhaps", "agreed"] * 10
    expected = [[0, 510, 0], [0, 509, 1], [0, 510, 0], [0, 510, 0]] * 10
    for _ in range(2):
        assert predict(["agreed " * 509 + suffix for suffix in suffixes]) == expected
    assert input_shapes == [(1, 512)] * 2


def test_labels_stay_aligned_with_null_empty_duplicate_and_long_texts(spark, tmp_path):
    expected_labels = {
        None: "unlabelled",
        "": "neutral",
        "agreed " * 600: "for",
        "never " * 600: "against",
    }
    df = spark.createDataFrame(
        list(enumerate(expected_labels)) * 20, "number int, text string"
    )
    labelled_df = classify(
        df.coalesce(1), F.col("text"), make_onnx_scorer(spark, tmp_path, classes=3)
    )
    assert collect_sorted_rows(labelled_df["number", "label"]) == sorted(
        list(enumerate(expected_labels.values())) * 20
    )


def test_invalid_model_output_fails_job(spark, tmp_path):
    df = spark.createDataFrame([("agreed",)], "text string")
    with pytest.raises(PythonException, match="3 finite logits"):
        classify(
            df, F.col("text"), make_onnx_scorer(spark, tmp_path, classes=2)
        ).collect()


def test_oversized_model_is_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(onnx_model, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="larger than"):
        make_onnx_scorer(spark, tmp_path, classes=3)
