"""SentencePiece encoding and decoding for unigram and byte-pair (BPE) models.

Each task processes its texts in blocks and replaces spaces with the space marker. Distinct words
that are not in the task's cache are sorted and segmented with the shared-prefix search in
`viterbi`. No shuffle is needed. The `sentencepiece` library is used only for the vocabulary and
text normalisation.
"""

from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stancetide.functions.ragged import get_list_offsets, slices
from stancetide.llm.blocks import iter_blocks, map_blocks, with_struct_fields
from stancetide.llm.corpus import sanitize_text
from stancetide.llm.tokenizer_files import read_tokenizer_file
from stancetide.llm.viterbi import Segmenter

SPACE_MARKER = "▁"

# Larger blocks yield longer shared prefixes, but memory use is about 12x the block size.
_BLOCK_BYTES = 2 << 20
_WORD_BATCH_SIZE = 10_000

# Capacity of each task's LRU cache of piece ids, measured in bytes of word text.
_MAX_CACHE_BYTES = 4 << 20

_PIECE_IDS_TYPE = pa.list_(pa.int32())
_VERIFIED_IDS_TYPE = pa.struct({"piece_ids": _PIECE_IDS_TYPE, "round_trip": pa.bool_()})


def encode_pieces(
    docs: DataFrame, model_path: str | Path, verify: bool = False
) -> DataFrame:
    """Tokenize each full text, adding `piece_ids` (without BOS/EOS) and their count `n_pieces`.

    Null and empty texts have no pieces, and document ids and duplicate rows do not affect the
    result. Ties between equally likely segmentations go to the one with the longer last piece.
    With `verify`, the ids are also decoded, and `round_trip` indicates whether the result matches
    the input. It is false if the model normalises the text or lacks one of its characters, or if
    the text contains U+2581, which every model treats as a space.
    """
    model = _read_validated_model(model_path)
    if verify:
        verified_ids = map_blocks(
            sanitize_text(),
            lambda: _PieceCodec(model).encode_and_check,
            _VERIFIED_IDS_TYPE,
            _BLOCK_BYTES,
        )
        docs = with_struct_fields(docs, verified_ids, _VERIFIED_IDS_TYPE.names)
    else:
        ids = map_blocks(
            sanitize_text(),
            lambda: _PieceCodec(model).encode,
            _PIECE_IDS_TYPE,
            _BLOCK_BYTES,
        )
        docs = docs.withColumn("piece_ids", ids)
    return docs.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


def decode_pieces(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `piece_ids` into a `text` column.

    A null list decodes to an empty string, and control pieces are skipped. Null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    model = _read_validated_model(model_path)
    texts = map_blocks(
        F.col("piece_ids"), lambda: _PieceCodec(model).decode, pa.string()
    )
    return df.withColumn("text", texts)


def _read_validated_model(path: str | Path) -> bytes:
    """Read a serialized model, rejecting models that do not support word-by-word encoding."""
    model_bytes = read_tokenizer_file(path)
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError(f"{path} is neither a unigram nor a byte-pair model")
    for entry in model.pieces:
        if entry.type in (entry.USER_DEFINED, entry.UNUSED):
            raise ValueError(
                f"{path} has the user-defined or unused piece {entry.piece!r}"
            )
        if SPACE_MARKER in entry.piece.lstrip(SPACE_MARKER):
            raise ValueError(
                f"{path} has the piece {entry.piece!r}, which spans two words"
            )
    return model_bytes


class _PieceCodec:
    """Per-task encoder and decoder for a SentencePiece model."""

    def __init__(self, model_bytes: bytes, recent_bytes: int = _MAX_CACHE_BYTES):
        self._model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        self._library = SentencePieceProcessor(model_proto=model_bytes)
        entries = self._model.pieces
        trainer = self._model.trainer_spec
        piece_to_id = {entry.piece: piece_id for piece_id, entry in enumerate(entries)}
        scores = {
            entry.piece: entry.score for entry in entries if entry.type == entry.NORMAL
        }
        self._segmenter = Segmenter(scores, byte_pair=trainer.model_type == trainer.BPE)
        self._ids = {piece: piece_to_id[piece] for piece in scores}
        self._byte_ids = [piece_to_id.get(f"<0x{byte:02X}>") for byte in range(256)]
        self._lines_are_apart = trainer.byte_fallback and "\n" not in "".join(scores)
        self._surfaces = pa.array(map(self._surface, entries), pa.binary())
        self._recent_bytes = recent_bytes
        self._recent_words = pa.array([], pa.large_string())
        self._recent_ids = pa.array([], _PIECE_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = self._marked_words(texts)
        words = words.dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            get_list_offsets(ids)[first_word_indices], ids.flatten()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        surfaces = pa.ListArray.from_arrays(
            get_list_offsets(id_lists), self._surfaces.take(ids)
        )
        dummy_prefix = b" " * self._model.normalizer_spec.add_dummy_prefix
        raw_texts = pc.binary_join(surfaces, b"").to_pylist()
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def encode_and_check(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        decoded = pa.concat_arrays([self.decode(block) for block in iter_blocks(ids)])
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoded, texts)], type=_VERIFIED_IDS_TYPE
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading space markers, and each text's first word index."""
        normalized = [self._library.normalize(text.as_py()).encode() for text in texts]
        text_starts = np.cumsum([0, *map(len, normalized)])
        content = b"".join(normalized)
        marker = SPACE_MARKER.encode()
        data = np.frombuffer(content, np.uint8)
        marker_starts = np.flatnonzero(data == marker[0])
        marker_starts = marker_starts[
            (data[marker_starts + 1] == marker[1])
            & (data[marker_starts + 2] == marker[2])
        ]

        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[marker_starts] = True
        is_word_start[marker_starts + len(marker)] = False
        is_word_start[text_starts] = True
        if self._lines_are_apart:
            is_word_start[1:] |= data == ord("\n")
        word_offsets = np.flatnonzero(is_word_start)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(content)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        return words, np.searchsorted(word_offsets, text_starts)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the piece ids of distinct words, segmenting only the cache misses."""
        match_indices = pc.index_in(self._recent_words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        miss_indices = miss_indices[
            pc.sort_indices(words.take(miss_indices)).to_numpy()
        ]
        encoded_batches = (
            pa.array(
                map(self._ids_of, self._segmenter.cut_sorted(batch.to_pylist())),
                _PIECE_IDS_TYPE,
            )
            for batch in slices(words.take(miss_indices), _WORD_BATCH_SIZE)
        )
        ids = pa.concat_arrays(
            [self._recent_ids.filter(match_indices.is_valid()), *encoded_batches]
        )
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        self._remember(words, ids, unused=match_indices.is_null())
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array, unused: pa.Array) -> None:
        """Cache a block's words ahead of the `unused` entries, evicting any beyond the size limit."""
        words = pa.concat_arrays([words, self._recent_words.filter(unused)])
        cumulative_bytes = np.cumsum(pc.binary_length(words).to_numpy())
        retained_count = np.searchsorted(
            cumulative_bytes, self._recent_bytes, side="right"
        )
        self._recent_words = words[:retained_count]
        self._recent_ids = pa.concat_arrays([ids, self._recent_ids.filter(unused)])[
            :retained_count
        ]

    def _ids_of(self, pieces: list[str]) -> list[int]:
        ids = [*map(self._ids.get, pieces)]
        if None not in ids:
            return ids
        ids = []
        for in_vocab, run in groupby(pieces, self._ids.__contains__):
            if in_vocab:
                ids += map(self._ids.get, run)
            elif self._model.trainer_spec.byte_fallback:
                ids += (self._byte_ids[byte] for byte in "".join(run).encode())
            else:
                ids.append(self._library.unk_id())
        return ids

    def _surface(self, entry) -> bytes:
        if entry.type == entry.BYTE:
            return bytes([int(entry.piece.strip("<>"), 16)])
        if entry.type == entry.UNKNOWN:
            return self._model.trainer_spec.unk_surface.encode()
        return (
            entry.piece.replace(SPACE_MARKER, " ").encode()
            if entry.type == entry.NORMAL
            else b""
        )
