"""Segment sorted words into subword pieces with one Viterbi search over their shared prefixes.

Iterating over sorted words is a depth-first traversal of their trie, with the Viterbi table as the
stack: entry d holds the forward score and last piece of the best segmentation of the current word's
first d characters. The next word reuses the entries of the common prefix and computes only the rest.

For a unigram model, the best segmentation maximises the sum of piece scores. For a byte-pair (BPE)
model, the scores are merge ranks, which are not additive. Its segmentation is the only one in which
every pair of adjacent pieces is also the result of running BPE on just that pair (Berglund and van
der Merwe, "Formalizing BPE tokenization", 2023), so such transitions score zero and all others
negative infinity.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
_UNKNOWN_PENALTY = 10.0

# A segmenter clears its caches once they hold more than this many results.
_MAX_CACHE_SIZE = 1 << 19

# A prefix's forward score, its last piece, and its longest suffix that is a prefix of some piece.
_Entry = tuple[float, str, str]


class Segmenter:
    """Finds the best segmentations from unigram `scores` or BPE merge ranks."""

    def __init__(self, scores: Mapping[str, float], byte_pair: bool):
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._piece_starts = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._best_step = (
            self._best_merge_step if byte_pair else self._best_unigram_step
        )
        self._forget()

    def cut_sorted(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece."""
        table: list[_Entry] = [(0.0, "", "")]
        previous_word = ""
        for word in words:
            prefix_length = _common_prefix_length(previous_word, word)
            del table[prefix_length + 1 :]
            entry = table[-1]
            for character in word[prefix_length:]:
                entry = self._best_step(table, *self._steps[entry[2] + character])
                table.append(entry)

            pieces, depth = [], len(word)
            while depth:
                pieces.append(piece := table[depth][1])
                depth -= len(piece)
            pieces.reverse()
            yield pieces
            previous_word = word

    def _best_unigram_step(
        self, table: list[_Entry], suffix: str, candidates: list[str]
    ) -> _Entry:
        best = (-math.inf, "", suffix)
        for piece in candidates:
            score = table[-len(piece)][0] + self._scores.get(piece, self._unknown_score)
            if score > best[0]:
                best = (score, piece, suffix)
        return best

    def _best_merge_step(
        self, table: list[_Entry], suffix: str, candidates: list[str]
    ) -> _Entry:
        """Return the entry for the first valid BPE transition, since exactly one scores zero."""
        for piece in candidates:
            if len(piece) == 1 or self._may_follow[piece][table[-len(piece)][1]]:
                return 0.0, piece, suffix

    def _forget(self) -> None:
        self._answers = 0
        self._steps = _MemoCache(self._advance)
        self._may_follow = _MemoCache(
            lambda right: _MemoCache(partial(self._stay_apart, right))
        )

    def _count_answer(self) -> None:
        self._answers += 1
        if self._answers > _MAX_CACHE_SIZE:
            self._forget()

    def _advance(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that starts a piece, and candidate last pieces, longest first."""
        self._count_answer()
        suffixes = [sys.intern(text[start:]) for start in range(len(text))]
        longest_suffix = next(
            (suffix for suffix in suffixes if suffix in self._piece_starts), ""
        )
        return longest_suffix, [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]

    def _stay_apart(self, right: str, left: str) -> bool:
        """Check whether running BPE on `left + right` yields the same two pieces.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        self._count_answer()
        symbols = list(left + right)
        while ranks := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


class _MemoCache(dict):
    """A dict that computes and caches missing values; much faster than `lru_cache` in the inner loop."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


def _common_prefix_length(first: str, second: str) -> int:
    length = 0
    for a, b in zip(first, second):
        if a != b:
            break
        length += 1
    return length
