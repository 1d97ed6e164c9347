"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, at least one
segment differs by at most one bit. Each segment is therefore indexed once per bit, with that bit
as a wildcard. Matching variants produce candidate pairs, which are verified by Hamming distance.
Fingerprints and segments are deduplicated before indexing, so exact duplicates add no work and a
variant never has more than two entries.

The joins use sort-merge hints. Spark estimates table size from file size, even after each row is
exploded into dozens, and would otherwise collect millions of rows on the driver for a broadcast.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.ragged import iter_blocks, get_list_offsets
from stancetide.llm.components import connected_components
from stancetide.llm.corpus import ascii_lower, bind_once, lookup, sanitize_text
from stancetide.operators.skew import HotKeys
from stancetide.schemas import BIGINT, build_schema
from stancetide.sources.scratch import materialize, materialize_and_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Fingerprints are compared pairwise only when at most this many share a segment.
PAIRWISE_LIMIT = 32

_FINGERPRINT_BITS = 64
_MAX_SUPPORTED_DISTANCE = 4
_HASH_BATCH_SIZE = 1 << 16
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and the SimHash of its text as a bigint `fingerprint`.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more
    than half of the XXH64 hashes (seed 42) of the space-joined shingles, including repeats. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashes)

    words = F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(_WORD_PATTERN), 0)
    hashed = docs.select("doc_id", bind_once(words, hash_shingles).alias("hashes"))
    return hashed.mapInArrow(
        _compute_simhash_batches,
        build_schema(doc_id=hashed.schema[0].dataType, fingerprint=BIGINT),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pairwise_limit: int = PAIRWISE_LIMIT,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` per input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and are clustered like any other. Rows with a duplicate or null id are each
    assigned by their own text; a component with only null ids has a null `component_id`.
    `pairwise_limit` affects performance only, never the result.
    """
    return group_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance, pairwise_limit
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the smallest id, with all its columns.

    Null ids sort last, and a hash of the text breaks ties between rows with the same id.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    clusters = find_near_duplicates(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    keys_to_keep = (
        clusters.filter("doc_id = component_id")
        .selectExpr("string(doc_id) AS key")
        .distinct()
    )
    # Deduplicate before the join so that a heavily repeated row is reduced within each task. A
    # string join key, unlike a struct, lets the join reuse the window's shuffle.
    return (
        docs.select(row_key.cast("string").alias("key"), F.struct("*").alias("row"))
        .withColumn(
            "repeat", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter("repeat = 1")
        .join(materialize(keys_to_keep).hint("merge"), "key", "left_semi")
        .select("row.*")
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pairwise_limit: int = PAIRWISE_LIMIT,
) -> DataFrame:
    """Cluster rows that already have `doc_id` and `fingerprint`; see `find_near_duplicates`."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    df, row_count = materialize_and_count(df.select("doc_id", "fingerprint"))
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        _build_edges(fingerprints, max_distance, pairwise_limit)
    ).hint("merge")
    members = materialize(
        fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "first_id",
            F.coalesce("leader", "fingerprint").alias("leader"),
        )
    )
    component_ids = materialize(
        members.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    )
    assignments = materialize(
        lookup(members, component_ids, "leader", by=["fingerprint"]).select(
            "fingerprint", "component_id"
        )
    )
    hot_keys = HotKeys.counted(fingerprints, "fingerprint", "copies", row_count)
    clustered = hot_keys.lookup_shuffled(df, assignments, by=["doc_id"])
    return clustered.select("doc_id", "fingerprint", "component_id")


def _compute_simhash_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for ids, hashes in (batch.columns for batch in batches):
        fingerprints = pa.chunked_array(
            map(_majority_bits, iter_blocks(hashes, _HASH_BATCH_SIZE)), pa.int64()
        )
        yield pa.record_batch(
            {"doc_id": ids, "fingerprint": fingerprints.combine_chunks()}
        )
    # The Python worker is reused and would otherwise retain its peak memory in later stages.
    pa.default_memory_pool().release_unused()


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise strict majority of each list of hashes, using per-byte histograms."""
    sizes = np.diff(get_list_offsets(hashes))
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(sizes)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > sizes[:, None]
    return pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())


def _build_edges(
    fingerprints: DataFrame, max_distance: int, pairwise_limit: int
) -> DataFrame:
    """Build (`one`, `other`) edges that connect all distinct fingerprints within `max_distance`."""
    members, member_count = materialize_and_count(
        fingerprints.select(
            "fingerprint", F.explode(_split_fingerprint(max_distance)).alias("segment")
        )
    )
    segments = materialize(members.groupBy("segment").agg(F.count("*").alias("size")))
    matches, hot_match_count = materialize_and_count(
        _find_matching_segments(segments), f"size > {pairwise_limit}"
    )
    hot_keys = HotKeys.counted(segments, "segment", "size", member_count)

    def join_members(df: DataFrame) -> DataFrame:
        return hot_keys.lookup_shuffled(members, df, "inner", by=["fingerprint"])

    left_candidates = join_members(
        matches.filter(F.col("size") <= pairwise_limit)
    ).selectExpr(
        "fingerprint AS one", "segment = partner AS same_segment", "partner AS segment"
    )
    edges = (
        join_members(left_candidates)
        .filter("NOT same_segment OR one < fingerprint")
        .filter(
            F.bit_count(F.col("one").bitwiseXOR(F.col("fingerprint"))) <= max_distance
        )
        .selectExpr("one", "fingerprint AS other")
    )
    if not hot_match_count:
        return edges
    hot_segments = matches.filter(F.col("size") > pairwise_limit)
    hot_segments = materialize(
        hot_segments.selectExpr("explode(array(segment, partner)) segment").distinct()
    )
    hot_members = materialize(
        join_members(hot_segments).select("fingerprint").distinct()
    )
    return edges.unionByName(_build_hot_segment_edges(hot_members, max_distance))


def _split_fingerprint(max_distance: int) -> Column:
    """Split a fingerprint into segments holding its unshifted `bits` from `low` to `high`."""
    num_segments = max_distance // 2 + 1
    segments = []
    for i in range(num_segments):
        positions = range(
            i * _FINGERPRINT_BITS // num_segments,
            (i + 1) * _FINGERPRINT_BITS // num_segments,
        )
        bits = F.col("fingerprint").bitwiseAND(
            F.lit(_bitmask(positions)).cast("bigint")
        )
        low = F.lit(positions[0])
        high = F.lit(positions[-1])
        segments.append(
            F.struct(bits.alias("bits"), low.alias("low"), high.alias("high"))
        )
    return F.array(*segments)


def _find_matching_segments(segments: DataFrame) -> DataFrame:
    """Return (`segment`, `partner`) pairs that differ by at most one bit, with the larger `size`."""
    variants = segments.selectExpr(
        "segment.*", "size", "explode(sequence(segment.low, segment.high)) AS wildcard"
    ).withColumn("variant", F.expr("bits & ~shiftleft(1L, wildcard)"))
    bit_unset = variants.filter("bits = variant").drop("bits")
    bit_set = variants.filter("bits != variant").selectExpr(
        "variant", "wildcard", "size AS others"
    )
    one_bit_matches = bit_unset.join(
        bit_set.hint("merge"), ["variant", "wildcard"]
    ).selectExpr(
        "struct(variant AS bits, low, high) AS segment",
        "struct(variant | shiftleft(1L, wildcard) AS bits, low, high) AS partner",
        "greatest(size, others) AS size",
    )
    exact_matches = segments.filter("size > 1").selectExpr(
        "segment", "segment AS partner", "size"
    )
    return one_bit_matches.unionByName(exact_matches)


def _build_hot_segment_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build connectivity-preserving edges for segments too frequent to compare pairwise.

    Two fingerprints within `max_distance` reach the same midpoint by each flipping half of their
    differing bits. Every fingerprint that reaches a midpoint is within `max_distance` of that
    midpoint's hub (its minimum fingerprint), so one edge to the hub is enough. The work per
    fingerprint is independent of how many fingerprints share the segment.
    """

    def generate_midpoints(max_flips: int) -> DataFrame:
        masks = [
            _bitmask(bits)
            for n in range(max_flips + 1)
            for bits in combinations(range(_FINGERPRINT_BITS), n)
        ]
        literals = ", ".join(f"{mask}L" for mask in masks)
        with_masks = fingerprints.withColumn(
            "mask", F.expr(f"explode(array({literals}))")
        )
        return with_masks.selectExpr("fingerprint", "fingerprint ^ mask AS midpoint")

    hub_radius = max_distance // 2
    probe_radius = max_distance - max_distance // 2
    hubs = (
        generate_midpoints(hub_radius)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("other"))
    )
    probes = generate_midpoints(probe_radius).withColumnRenamed("fingerprint", "one")
    edges = probes.join(hubs.hint("merge"), "midpoint")
    return edges.filter("one != other").select("one", "other").distinct()


def _bitmask(positions) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    unsigned = sum(1 << position for position in positions)
    return int.from_bytes(unsigned.to_bytes(8), signed=True)
