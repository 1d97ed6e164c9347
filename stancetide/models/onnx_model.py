"""Batch inference with a full-size transformer exported to ONNX. Requires `onnxruntime`."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stancetide.functions.ragged import WORD_BLOCK_SIZE, iter_blocks
from stancetide.models.scorer import ColumnScorer
from stancetide.models.subwords import SubwordEncoder
from stancetide.schemas import DOUBLE
from stancetide.sources.folders import Folder
from stancetide.stances import STANCES

# Maximum size of a model file that is broadcast to the executors.
MAX_MODEL_BYTES = 1 << 30

# Number of texts sorted by length before batching, to minimise padding.
_SORT_BUFFER_SIZE = 2048

# Attention memory is quadratic in sequence length, so long texts run in smaller batches. Larger
# batches would only be memory-bound.
_MAX_TOKENS_PER_BATCH = 1024

# Comments on a long post are truncated away, so they all encode to the same input. Each worker
# caches the logits of this many max-length inputs, which are also the most expensive to score.
_INPUT_CACHE_SIZE = 1024


class OnnxScorer(ColumnScorer):
    """Scores padded batches with a model that maps `input_ids` and `attention_mask` to logits.

    Each Python worker loads the model once and reuses it across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        content: bytes,
        encoder: SubwordEncoder,
        labels: Sequence[str] = STANCES,
        batch_size: int = 16,
    ):
        _validate_model_size(len(content))
        broadcast_model = spark.sparkContext.broadcast(content)
        self.labels = tuple(labels)
        self._logits = predict_batch_udf(
            lambda: _load_predictor(
                broadcast_model.value, encoder, len(labels), batch_size
            ),
            return_type=ArrayType(DOUBLE),
            batch_size=_SORT_BUFFER_SIZE,
        )

    @classmethod
    def from_file(cls, model_file: Folder, encoder: SubwordEncoder) -> Self:
        """Load the model from an `.onnx` file."""
        _validate_model_size(model_file.size())
        model_df = model_file.spark.read.format("binaryFile").load(model_file.path)
        return cls(model_file.spark, bytes(model_df.first().content), encoder)

    @classmethod
    def from_table(cls, table: DataFrame, encoder: SubwordEncoder) -> Self:
        """Load the model from the binary `model` column of a single-row table."""
        sizes = table.select(F.octet_length("model")).take(2)
        if len(sizes) != 1:
            raise ValueError("the table must hold exactly one model")
        _validate_model_size(sizes[0][0])
        return cls(table.sparkSession, bytes(table.first().model), encoder)

    def scores(self, text: Column) -> Column:
        """Return one logit per label, or null if the text is null."""
        return F.when(text.isNotNull(), self._logits(F.coalesce(text, F.lit(""))))


def _validate_model_size(model_bytes: int) -> None:
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(f"the model is larger than {MAX_MODEL_BYTES} bytes")


def _load_predictor(
    model: bytes, encoder: SubwordEncoder, classes: int, batch_size: int
) -> Callable[[np.ndarray], np.ndarray]:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
    encode_batch = encoder.batch_encoder()
    piece_ids = np.array(encoder.piece_ids, np.int64)

    def run_inference(input_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        inputs = {"input_ids": input_ids, "attention_mask": mask.astype(np.int64)}
        logits = session.run(None, inputs)[0]
        if logits.shape != (len(input_ids), classes) or not np.isfinite(logits).all():
            raise ValueError(f"the model must give {classes} finite logits per text")
        return logits

    @lru_cache(maxsize=_INPUT_CACHE_SIZE)
    def score_max_length_input(token_ids: tuple[int, ...]) -> np.ndarray:
        input_ids = np.array([token_ids], np.int64)
        return run_inference(input_ids, np.ones_like(input_ids))

    def score_batch(
        token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        positions = np.arange(lengths.max())
        mask = positions < lengths[:, None]
        input_ids = token_ids.take(starts[:, None] + positions, mode="clip") * mask
        if lengths.min() == encoder.max_length:
            return np.concatenate(
                [score_max_length_input(tuple(row)) for row in input_ids.tolist()]
            )
        chunk_size = max(1, _MAX_TOKENS_PER_BATCH // len(positions))
        chunks = (
            slice(offset, offset + chunk_size)
            for offset in range(0, len(starts), chunk_size)
        )
        return np.concatenate(
            [run_inference(input_ids[chunk], mask[chunk]) for chunk in chunks]
        )

    def predict(texts: np.ndarray) -> np.ndarray:
        blocks = iter_blocks(pa.array(texts, pa.string()), WORD_BLOCK_SIZE)
        encoded = [encode_batch(block) for block in blocks]
        token_ids = piece_ids[np.concatenate([block.positions for block in encoded])]
        lengths = np.concatenate([np.diff(block.bounds) for block in encoded])
        starts = np.cumsum(lengths) - lengths
        logits = np.empty((len(texts), classes))
        for batch_indices in np.split(
            np.argsort(lengths), range(batch_size, len(texts), batch_size)
        ):
            logits[batch_indices] = score_batch(
                token_ids, starts[batch_indices], lengths[batch_indices]
            )
        return logits

    return predict
