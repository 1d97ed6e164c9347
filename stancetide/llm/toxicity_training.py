"""Train the toxicity tagger on a bounded sample of labelled texts.

The CRF is trained on word-level labels. These come from annotated spans when available. With only
text-level labels, word labels are inferred from cues: a small set of words and prefixes that
together cover the toxic texts and rarely occur in the clean ones.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.blocks import iter_blocks
from stancetide.llm.corpus import sanitize_text
from stancetide.llm.crf import SequenceBatch, CrfModel, fit_crf
from stancetide.llm.toxicity import (
    ToxicityTagger,
    build_sequence_batch,
    top_word_probabilities,
    lookup_hash_indices,
    compute_text_scores,
)
from stancetide.llm.word_features import WordTokenizer, WordBatch
from stancetide.sources.scratch import cached

MAX_SAMPLE_ROWS = 3_000
MAX_SAMPLE_BYTES = 6 << 20

_BATCH_BYTES = 1 << 16

# Expected fraction of toxic texts among the texts that contain a true cue.
_MIN_PURITY = 0.9

# Penalty per clean text containing a cue, and the minimum net gain, in units of toxic texts covered.
_CLEAN_TEXT_PENALTY = 1.5
_MIN_GAIN = 2.5
# Each text adds the square root of a cue's occurrence count to its gain; the count is capped here.
_MAX_OCCURRENCES = 4

# A feature is selected if at least this fraction of the words that have it are toxic.
_MIN_TOXIC_RATIO = 0.1

_EXPONENT_CANDIDATES = (1, 2, 3, 4, 6, 8, 12)
_NEVER_TOXIC_SCORE = -50.0


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> pa.Table:
    """Collect untruncated texts and their labels, up to `max_rows` and `max_bytes` per class.

    `labels` has `doc_id`, `toxic` (0 or 1) and optionally `toxic_spans`, as returned by
    `score_toxicity`. Rows are sampled by a hash of the id, so the result is independent of
    partitioning. Null labels and labels without a matching document are ignored. Identical texts
    are deduplicated and count as toxic if any of their labels is toxic.
    """
    label_columns = [
        name for name in ("toxic", "toxic_spans") if name in labels.columns
    ]
    max_label_aggs = [F.max(name).alias(name) for name in label_columns]
    valid_labels = (
        labels.withColumn("toxic", F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(*max_label_aggs)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id"))
    )
    clean_df, toxic_df = (
        valid_labels.where(f"toxic = {label}").orderBy("lot").limit(max_rows)
        for label in (0, 1)
    )
    sampled_df = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .where(F.octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(*max_label_aggs)
        .withColumn("lot", F.xxhash64("text"))
    )
    with cached(sampled_df):
        sizes = sampled_df.select(
            "lot", "toxic", F.octet_length("text").cast("bigint").alias("bytes")
        )
        sizes = sizes.orderBy("lot").limit(2 * max_rows).toArrow().to_pandas()
        bytes_by_class = sizes.groupby("toxic")["bytes"]
        within_limits = (bytes_by_class.cumsum() <= max_bytes) & (
            bytes_by_class.cumcount() < max_rows
        )
        hash_cutoffs = sizes[within_limits].groupby("toxic")["lot"].max()
        predicates = [
            f"toxic = {label} AND lot <= {cutoff}"
            for label, cutoff in hash_cutoffs.items()
        ]
        sample = sampled_df.where(" OR ".join(predicates) or "false").toArrow()
    return sample.sort_by("lot").select(["text", *label_columns])


def fit_tagger(sample: pa.Table) -> ToxicityTagger:
    """Fit a tagger on the output of `collect_labelled_sample`.

    If the sample has no toxic words, the tagger scores every text zero. Toxic texts with no
    annotated or inferred toxic word are excluded rather than treated as clean examples.
    """
    tokenizer = WordTokenizer()
    if "toxic_spans" in sample.column_names:
        tag_words = _tag_words_from_spans
    else:
        tag_words = partial(_tag_words_from_cues, *_find_toxic_cues(tokenizer, sample))

    def iter_tagged_batches() -> Iterator[tuple[WordBatch, np.ndarray]]:
        for rows, words in _iter_batches(tokenizer, sample):
            tags = tag_words(rows, words)
            is_clean = rows["toxic"].to_numpy() == 0
            is_usable = is_clean[words.text] | np.isin(words.text, words.text[tags])
            yield words.take(is_usable), tags[is_usable]

    hashes = _select_features(iter_tagged_batches)
    if not len(hashes):
        return ToxicityTagger(
            hashes,
            CrfModel(
                np.zeros(1),
                np.array([[0, _NEVER_TOXIC_SCORE], [0, _NEVER_TOXIC_SCORE]]),
            ),
        )
    batches = [
        (build_sequence_batch(words, hashes), tags)
        for words, tags in iter_tagged_batches()
    ]
    crf = fit_crf(batches, len(hashes))
    return ToxicityTagger(hashes, crf, _select_best_exponent(crf, batches))


def _select_best_exponent(
    crf: CrfModel, batches: Sequence[tuple[SequenceBatch, np.ndarray]]
) -> float:
    """Return the exponent that minimises the squared error of the sample's text scores."""
    top_probabilities, is_toxic = [], []
    for sequences, tags in batches:
        if len(tags):
            offsets = np.flatnonzero(np.append(sequences.opens, True))
            top_probabilities.extend(
                top_word_probabilities(crf.marginals(sequences), offsets)
            )
            is_toxic.extend(np.logical_or.reduceat(tags, offsets[:-1]))
    errors = [
        compute_text_scores(np.array(top_probabilities), exponent) - is_toxic
        for exponent in _EXPONENT_CANDIDATES
    ]
    return _EXPONENT_CANDIDATES[np.square(errors).sum(axis=1).argmin()]


def _iter_batches(
    tokenizer: WordTokenizer, sample: pa.Table
) -> Iterator[tuple[pa.Table, WordBatch]]:
    offset = 0
    for texts in iter_blocks(sample["text"].combine_chunks(), _BATCH_BYTES):
        yield sample.slice(offset, len(texts)), tokenizer.read(texts.to_pylist())
        offset += len(texts)


def _select_features(
    iter_tagged_batches: Callable[[], Iterator[tuple[WordBatch, np.ndarray]]],
) -> np.ndarray:
    """Select the features typical of toxic words, plus those that distinguish clean words.

    The latter are the spelling features of similarly spelled words, and the context features of
    words adjacent to a toxic word.
    """
    toxic_features = _concat_arrays(
        [words.features()[:, tags].ravel() for words, tags in iter_tagged_batches()]
    )
    hashes, toxic_counts = np.unique(
        toxic_features[toxic_features != 0], return_counts=True
    )
    total_counts = sum(
        _count_known_hashes(hashes, words.features())
        for words, _ in iter_tagged_batches()
    )
    indicative_hashes = hashes[toxic_counts >= _MIN_TOXIC_RATIO * total_counts]
    selected = [indicative_hashes]
    for words, tags in iter_tagged_batches():
        *_, previous_hashes, next_hashes = words.features()
        has_similar_spelling = (
            lookup_hash_indices(indicative_hashes, words.spelling) >= 0
        ).any(axis=0)
        selected += [previous_hashes[np.roll(tags, 1)], next_hashes[np.roll(tags, -1)]]
        selected.append(np.unique(words.spelling[:, has_similar_spelling]))
    return np.setdiff1d(_concat_arrays(selected), np.uint64(0))


def _tag_words_from_spans(rows: pa.Table, words: WordBatch) -> np.ndarray:
    tags = np.zeros(len(words.text), bool)
    for text_index, spans in enumerate(rows["toxic_spans"].to_pylist()):
        for span in spans or ():
            tags |= (
                (words.text == text_index)
                & (words.start < span["end"])
                & (words.end > span["start"])
            )
    return tags


def _tag_words_from_cues(
    sure_cues: np.ndarray, doubtful_cues: np.ndarray, rows: pa.Table, words: WordBatch
) -> np.ndarray:
    """Tag the words of toxic texts that match a cue.

    Doubtful cues are ignored in texts that contain a sure cue, unless a word matches both kinds.
    """
    matches_sure = (lookup_hash_indices(sure_cues, words.spelling) >= 0).any(axis=0)
    matches_doubtful = (lookup_hash_indices(doubtful_cues, words.spelling) >= 0).any(
        axis=0
    )
    covered_texts = np.setdiff1d(
        words.text[matches_sure], words.text[matches_sure & matches_doubtful]
    )
    tags = matches_sure | (matches_doubtful & ~np.isin(words.text, covered_texts))
    return tags & (rows["toxic"].to_numpy() == 1)[words.text]


def _find_toxic_cues(
    tokenizer: WordTokenizer, sample: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of toxic words and prefixes: sure cues (in no clean text) and doubtful cues.

    First select the candidates whose occurrence, or repeated occurrence, is significantly
    associated with toxic texts after correcting for multiple comparisons. Then apply greedy set
    cover to the remaining texts; a covered text adds no gain to its other words.
    """
    counts_by_text = [
        np.unique(spelling, return_counts=True)
        for spelling in _iter_deduplicated_texts(tokenizer, sample, 1)
    ]
    text_ids = np.repeat(
        np.arange(len(counts_by_text), dtype=np.int32),
        [len(hashes) for hashes, _ in counts_by_text],
    )
    weights = np.sqrt(
        np.minimum(
            _concat_arrays([counts for _, counts in counts_by_text], np.int64),
            _MAX_OCCURRENCES,
        )
    )
    candidates = pa.array(
        _concat_arrays([hashes for hashes, _ in counts_by_text])
    ).dictionary_encode()
    hashes = candidates.dictionary.to_numpy()
    cue_ids = candidates.indices.to_numpy()
    del counts_by_text
    clean_counts, clean_repeat_counts, clean_total = _count_in_clean_texts(
        tokenizer, sample, hashes
    )
    base_rate = (len(cue_ids) + 1) / (len(cue_ids) + clean_total + 2)
    toxic_log_ratio = np.log(_MIN_PURITY / base_rate)
    clean_log_ratio = np.log((1 - _MIN_PURITY) / (1 - base_rate))

    def is_significant(
        toxic_cue_ids: np.ndarray, clean_text_counts: np.ndarray
    ) -> np.ndarray:
        log_odds = (
            toxic_log_ratio * np.bincount(toxic_cue_ids, minlength=len(hashes))
            + clean_log_ratio * clean_text_counts
        )
        return log_odds > np.log(len(hashes) + 1)

    selected = is_significant(cue_ids, clean_counts) | is_significant(
        cue_ids[weights > 1], clean_repeat_counts
    )
    while (uncovered := ~np.isin(text_ids, text_ids[selected[cue_ids]])).any():
        text_ids = text_ids[uncovered]
        cue_ids = cue_ids[uncovered]
        weights = weights[uncovered]
        gains = (
            np.bincount(cue_ids, weights, len(hashes))
            - _CLEAN_TEXT_PENALTY * clean_counts
        )
        if gains.max() < _MIN_GAIN:
            break
        selected[gains.argmax()] = True
    return hashes[selected & (clean_counts == 0)], hashes[selected & (clean_counts > 0)]


def _count_in_clean_texts(
    tokenizer: WordTokenizer, sample: pa.Table, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Count the clean texts that contain each hash, and those that contain it more than once.

    The third value is the number of distinct hashes per clean text, summed over those texts.
    """
    present, repeated = [], []
    for spelling in _iter_deduplicated_texts(tokenizer, sample, 0):
        unique_hashes, counts = np.unique(spelling, return_counts=True)
        present.append(unique_hashes)
        repeated.append(unique_hashes[counts > 1])
    return (
        _count_known_hashes(hashes, _concat_arrays(present)),
        _count_known_hashes(hashes, _concat_arrays(repeated)),
        sum(map(len, present)),
    )


def _iter_deduplicated_texts(
    tokenizer: WordTokenizer, sample: pa.Table, label: int
) -> Iterator[np.ndarray]:
    """Yield the spelling hashes of each text with the given label, skipping near-duplicates.

    Near-duplicates would inflate the counts of their rare words and make them look like cues.
    """
    seen = set()
    for _, words in _iter_batches(
        tokenizer, sample.filter(sample["toxic"].to_numpy() == label)
    ):
        for spelling in np.split(words.spelling, np.flatnonzero(words.opens), axis=1)[
            1:
        ]:
            word_hashes = spelling[0]
            trigram_minhash = (
                word_hashes + 3 * np.roll(word_hashes, 1) + 9 * np.roll(word_hashes, 2)
            ).min()
            if trigram_minhash not in seen:
                seen.add(trigram_minhash)
                yield spelling


def _count_known_hashes(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Count the occurrences of each known hash in `hashes`."""
    return np.bincount(
        lookup_hash_indices(known_hashes, hashes).ravel() + 1,
        minlength=len(known_hashes) + 1,
    )[1:]


def _concat_arrays(arrays: Sequence[np.ndarray], dtype=np.uint64) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *arrays])
