"""Uncased WordPiece encoding, and a scorer based on saved subword weights."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from stancetide.functions.ragged import (
    vectorize_int_list_function,
    get_list_offsets,
    sum_by_offsets,
    matrix_to_list_array,
    build_list_array,
    iter_word_blocks,
)
from stancetide.models.scorer import ColumnScorer, get_weight_columns
from stancetide.schemas import BIGINT, DOUBLE, INT, build_schema
from stancetide.sources.tables import collect_parameter_rows
from stancetide.stances import STANCES

# Maximum input length, including [CLS] and [SEP], and maximum word length; longer words map to [UNK].
MAX_INPUT_LENGTH = 512
MAX_WORD_LENGTH = 100

UNKNOWN, START, END = "[UNK]", "[CLS]", "[SEP]"

# Removed first: U+FFFD, and control and format characters other than tab, LF and CR.
_CONTROL_CHAR_PATTERN = r"[\x{FFFD}\p{Cc}\p{Cf}&&[^\t\n\r]]"
# Characters tokenized as standalone words: punctuation, ASCII symbols and CJK ideographs, for
# which all of Unicode planes 2 and 3 are reserved.
_SINGLE_TOKEN_CHARS = (
    r"\p{P}$+<=>^`|~"
    r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{3FFFD}"
)
_WORD_PATTERN = rf"[{_SINGLE_TOKEN_CHARS}]|[^{_SINGLE_TOKEN_CHARS}\p{{White_Space}}]+"


class EncodedBatch(NamedTuple):
    """Model inputs for a batch of texts, stored as a flat array of vocabulary indices."""

    positions: np.ndarray
    bounds: np.ndarray
    uncut_lengths: np.ndarray


@dataclass(frozen=True)
class SubwordEncoder:
    """Tokenizes texts into vocabulary pieces by greedy longest match (WordPiece)."""

    pieces: Sequence[str]
    piece_ids: Sequence[int]
    max_length: int = MAX_INPUT_LENGTH

    def __post_init__(self):
        if missing := {UNKNOWN, START, END}.difference(self.pieces):
            raise ValueError(f"the vocabulary lacks {sorted(missing)}")

    @classmethod
    def from_table(
        cls, vocabulary: DataFrame, max_length: int = MAX_INPUT_LENGTH
    ) -> Self:
        """Build an encoder from a table with `piece` and `piece_id` columns."""
        rows = sorted(collect_parameter_rows(vocabulary.select("piece_id", "piece")))
        return cls(
            [row.piece for row in rows], [row.piece_id for row in rows], max_length
        )

    def numbered(self) -> Self:
        """Return a copy for models that expect zero-based vocabulary indices as piece ids."""
        return replace(self, piece_ids=range(len(self.pieces)))

    @property
    def capacity(self) -> int:
        """Maximum number of pieces between [CLS] and [SEP]."""
        return self.max_length - 2

    def encode(self, text: Column) -> Column:
        """Return a struct of `input_ids` and `pieces`, the piece count before truncation."""

        @F.arrow_udf(build_schema(input_ids=ArrayType(BIGINT), pieces=INT))
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_batch = self.batch_encoder()
            piece_ids = np.array(self.piece_ids, np.int64)
            for texts in iter_word_blocks(batches):
                batch = encode_batch(texts)
                input_ids = build_list_array(
                    pa.array(piece_ids[batch.positions]), batch.bounds, texts
                )
                yield _to_struct_with_lengths("input_ids", input_ids, batch)

        return encode_texts(text)

    def count_pieces(self, text: Column) -> Column:
        """Return the piece count before truncation, or 0 if the text is null."""

        @F.arrow_udf(INT)
        def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_batch = self.batch_encoder()
            for texts in iter_word_blocks(batches):
                yield pa.array(encode_batch(texts).uncut_lengths, pa.int32())

        return count_pieces(text)

    def batch_encoder(self) -> Callable[[pa.Array], EncodedBatch]:
        """Build the encoding function that a task applies to each of its Arrow batches.

        Pieces never span a space, so only the distinct space-separated words of a batch are
        tokenized, and the texts are reassembled with vectorized array operations.
        """
        tokenizer = self._tokenizer()
        tokenize_words = vectorize_int_list_function(
            lambda word: tokenizer.encode(word).ids
        )
        start_id = tokenizer.token_to_id(START)
        end_id = tokenizer.token_to_id(END)

        def encode_batch(texts: pa.Array) -> EncodedBatch:
            words = pc.split_pattern(
                pc.replace_substring(texts.fill_null(""), "\n", " "), " "
            )
            word_pieces = tokenize_words(words.flatten())
            text_pieces = build_list_array(
                word_pieces.flatten(),
                get_list_offsets(word_pieces)[get_list_offsets(words)],
                nulls_like=words,
            )
            truncated = pc.list_slice(text_pieces, 0, self.capacity)
            offsets = get_list_offsets(truncated)
            vocab_indices = np.insert(
                truncated.flatten().to_numpy(),
                np.repeat(offsets, 2)[1:-1],
                np.tile([start_id, end_id], len(texts)),
            )
            offsets_with_special_tokens = offsets + 2 * np.arange(len(offsets))
            return EncodedBatch(
                vocab_indices,
                offsets_with_special_tokens,
                np.diff(get_list_offsets(text_pieces)),
            )

        return encode_batch

    def _tokenizer(self) -> Tokenizer:
        vocab = {piece: index for index, piece in enumerate(self.pieces)}
        tokenizer = Tokenizer(
            models.WordPiece(
                vocab, unk_token=UNKNOWN, max_input_chars_per_word=MAX_WORD_LENGTH
            )
        )
        tokenizer.normalizer = normalizers.Sequence(
            [
                normalizers.Replace(Regex(_CONTROL_CHAR_PATTERN), ""),
                normalizers.Lowercase(),
                normalizers.NFD(),
                normalizers.Replace(Regex(r"\p{Mn}"), ""),
            ]
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )
        return tokenizer


class SubwordScorer(ColumnScorer):
    """Scores a text by averaging the weights of its encoded pieces.

    `model` has `piece_id`, `piece` and one integer `<label>_weight` column per label.
    """

    def __init__(
        self,
        model: DataFrame,
        labels: Sequence[str] = STANCES,
        max_length: int = MAX_INPUT_LENGTH,
    ):
        rows = sorted(
            collect_parameter_rows(
                model.select("piece_id", "piece", *get_weight_columns(labels))
            )
        )
        self.labels = tuple(labels)
        self.encoder = SubwordEncoder(
            [row.piece for row in rows], [row.piece_id for row in rows], max_length
        )
        self.weights = np.array([row[2:] for row in rows], np.int64)

    def scores(self, text: Column) -> Column:
        """Return one logit per label, or null if the text is null."""
        return self.assess(text)["scores"]

    def assess(self, text: Column) -> Column:
        """Return a struct of `scores` and `pieces`, the piece count before truncation."""

        @F.arrow_udf(build_schema(scores=ArrayType(DOUBLE), pieces=INT))
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_batch = self.encoder.batch_encoder()
            for texts in iter_word_blocks(batches):
                batch = encode_batch(texts)
                weights_by_label = (
                    weights[batch.positions] for weights in self.weights.T
                )
                sums = [
                    sum_by_offsets(weights, batch.bounds)
                    for weights in weights_by_label
                ]
                means = np.column_stack(sums) / np.diff(batch.bounds)[:, None]
                yield _to_struct_with_lengths(
                    "scores", matrix_to_list_array(means, nulls_like=texts), batch
                )

        return score_texts(text)


def _to_struct_with_lengths(
    field_name: str, values: pa.Array, batch: EncodedBatch
) -> pa.StructArray:
    lengths = pa.array(batch.uncut_lengths, pa.int32())
    return pa.StructArray.from_arrays([values, lengths], [field_name, "pieces"])
