"""Tokenize a batch of texts into words with offsets, and compute hashed word features."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Prefix features let the model generalise from a word to its inflections and compounds.
_PREFIX_LENGTHS = (4, 5, 6, 7)

# An odd multiplier: the 64-bit golden ratio constant.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BMP_CODE_POINT = 0xFFFF


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, each with a `text` index and `start`/`end` code point offsets.

    `spelling` holds one row of whole-word hashes, followed by one row per prefix length.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelling: np.ndarray

    @property
    def opens(self) -> np.ndarray:
        """Boolean mask marking the first word of each text."""
        return np.diff(self.text, prepend=-1) != 0

    def take(self, mask: np.ndarray) -> Self:
        """Return the words selected by a boolean mask."""
        return WordBatch(*(values[..., mask] for values in vars(self).values()))

    def features(self) -> np.ndarray:
        """Return the `spelling` rows plus hashes of the previous and next word (0 if absent)."""
        word_hashes = self.spelling[0]
        is_first_word = self.opens
        previous_hashes = np.where(
            is_first_word, 0, (np.roll(word_hashes, 1) + 1) * _HASH_MULTIPLIER
        )
        next_hashes = np.roll(
            np.where(is_first_word, 0, (word_hashes + 2) * _HASH_MULTIPLIER), -1
        )
        return np.vstack([self.spelling, previous_hashes, next_hashes])


class WordTokenizer:
    """Case-insensitive tokenizer for runs of Basic Multilingual Plane letters, digits and marks."""

    def __init__(self):
        characters = map(chr, range(_MAX_BMP_CODE_POINT + 1))
        case_fold_table = [
            ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LNM")
            for c in characters
        ]
        self._folded = np.array(case_fold_table, np.uint16)

    def read(self, texts: Sequence[str]) -> WordBatch:
        """Tokenize the texts and return all their words in order."""
        code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
        folded_chars = self._folded.take(code_points, mode="clip")
        boundaries = np.flatnonzero(
            np.diff(folded_chars != 0, prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]

        # The polynomial hash of any substring can be derived from prefix sums modulo 2**64.
        powers = np.cumprod(np.full(len(folded_chars), _HASH_MULTIPLIER))
        prefix_sums = np.zeros(len(folded_chars) + 1, np.uint64)
        np.cumsum(folded_chars * powers, out=prefix_sums[1:])
        inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -len(folded_chars), 1 << 64))
        start_sums = prefix_sums[starts]
        inverse_powers = powers[::-1][starts] * inverse
        end_offsets = [
            ends,
            *(np.minimum(starts + length, ends) for length in _PREFIX_LENGTHS),
        ]
        spelling = np.array(
            [
                (prefix_sums[end] - start_sums) * inverse_powers + i
                for i, end in enumerate(end_offsets)
            ]
        )

        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        return WordBatch(
            text_ids,
            starts - text_starts[text_ids],
            ends - text_starts[text_ids],
            spelling,
        )
