"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF predicts the probability that each word is toxic. Consecutive high-probability words form
toxic spans, and a document's score is the probability that at least one of its top-k words is
toxic. Scoring requires no shuffle. See `toxicity_training` for model training.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from stancetide.llm.blocks import map_blocks, with_struct_fields
from stancetide.llm.corpus import sanitize_text
from stancetide.llm.crf import SequenceBatch, CrfModel
from stancetide.llm.word_features import WordTokenizer, WordBatch

THRESHOLD = 0.3

# Using every word would let small probabilities accumulate until any long text scored as toxic.
_TOP_K_WORDS = 3

# Scores are rounded because their floating-point error depends on the other texts in the block.
_SCORE_DECIMALS = 9
_BLOCK_BYTES = 1 << 18

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "toxic_spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF model and its feature hashes. Model size is bounded by the training sample size.

    Word probabilities are raised to the power `caution` when scoring a document. With a value
    above 1, a single high-confidence word still marks a text as toxic, but ambiguous words do so
    only if there are several.
    """

    feature_hashes: np.ndarray
    crf: CrfModel
    caution: float = 1.0


def score_toxicity(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 and `toxic_spans` to every row, based only on the text.

    A span is a run of consecutive words at or above the threshold. It has a half-open code point
    range [`start`, `end`) and its maximum word probability as `score`. Texts that are null, empty
    or have no words score zero and have no spans. Identical texts get identical results,
    regardless of their ids.
    """
    return with_struct_fields(
        docs, _predict_toxicity(tagger, threshold), _PREDICTION_TYPE.names
    )


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(_predict_toxicity(tagger, threshold)["score"] < threshold)


def lookup_hash_indices(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `known_hashes`, or -1 if it is not found."""
    indices = pc.index_in(hashes.ravel(), value_set=pa.array(known_hashes, pa.uint64()))
    return indices.fill_null(-1).to_numpy().reshape(hashes.shape)


def build_sequence_batch(words: WordBatch, feature_hashes: np.ndarray) -> SequenceBatch:
    """Encode a batch of words as CRF input sequences of feature indices."""
    return SequenceBatch(
        lookup_hash_indices(feature_hashes, words.features()), words.opens
    )


def top_word_probabilities(
    word_probs: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return one zero-padded row of top-k word probabilities per text in `text_offsets`."""
    padding = np.zeros(_TOP_K_WORDS)
    probs_by_text = np.split(word_probs, text_offsets[1:-1])
    return np.array(
        [np.sort(np.append(padding, probs))[-_TOP_K_WORDS:] for probs in probs_by_text]
    )


def compute_text_scores(top_probs: np.ndarray, exponent: float) -> np.ndarray:
    """Return the probability that at least one word in each row is toxic (noisy-OR)."""
    return 1 - np.prod(1 - top_probs**exponent, axis=1)


def _predict_toxicity(tagger: ToxicityTagger, threshold: float) -> Column:
    def build_predictor():
        return partial(_predict_block, WordTokenizer(), tagger, threshold)

    return map_blocks(sanitize_text(), build_predictor, _PREDICTION_TYPE, _BLOCK_BYTES)


def _predict_block(
    reader: WordTokenizer, tagger: ToxicityTagger, threshold: float, texts: pa.Array
) -> pa.Array:
    words = reader.read(texts.to_pylist())
    word_probs = tagger.crf.marginals(
        build_sequence_batch(words, tagger.feature_hashes)
    ).round(_SCORE_DECIMALS)
    text_offsets = np.searchsorted(words.text, np.arange(len(texts) + 1))
    scores = compute_text_scores(
        top_word_probabilities(word_probs, text_offsets), tagger.caution
    )

    is_toxic = word_probs >= threshold
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~words.opens
    span_starts = np.flatnonzero(is_toxic & ~continues_span)
    span_ends = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    spans = pa.StructArray.from_arrays(
        [
            words.start[span_starts],
            words.end[span_ends],
            np.maximum.reduceat(word_probs, span_starts),
        ],
        type=_SPAN_TYPE,
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, text_offsets), spans
    )
    return pa.StructArray.from_arrays(
        [np.round(scores, _SCORE_DECIMALS), spans_by_text], type=_PREDICTION_TYPE
    )
