"""Detect near-duplicate documents with SimHash and covering locality-sensitive hashing (LSH).

Each bit position is assigned a nonzero vector of r + 1 bits, and hash table v uses the positions
whose vector has an odd dot product with v. Any r vectors are all orthogonal to some nonzero v over
GF(2), so two fingerprints within Hamming distance r collide in that table. There are no false negatives.

Identical fingerprints are deduplicated into one node. A bucket that is too large for one task is
split recursively on its unmasked bits. Each level halves those bits, so bucket sizes are bounded
after a few levels. Each bucket emits a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.llm.batches import (
    to_utf8_bytes,
    flat,
    lengths_to_offsets,
    sliced_udf,
    iter_slices,
)
from matweave.llm.components import find_component_roots, with_components
from matweave.llm.documents import ROW_KEY, join_lookup, named, row_key
from matweave.plans.load import choose_task_count
from matweave.plans.skew import lookup_join
from matweave.session import ScratchTables, stage

HASH_SEED = 42
# Maximum number of distinct fingerprints compared pairwise in one task.
MAX_BUCKET = 4096

_BITS = 64
_SHINGLES_AT_ONCE = 60_000
_MEMBERS_AT_ONCE = 50_000
_BUCKET = ["mask", "bits"]


def compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash fingerprint of one text as eight little-endian bytes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text column as a signed bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, after ASCII
    lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle, and a text with
    no words has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return sliced_udf(kernel, "bigint")(text)


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build signed masks that all include ``fixed_mask``, such that some mask excludes any ``radius`` other bits."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_positions = [pos for pos in range(_BITS) if not fixed_mask >> pos & 1]

    def build_mask(table: int) -> int:
        positions = (
            pos
            for i, pos in enumerate(free_positions)
            if (vectors[i % len(vectors)] & table).bit_count() % 2
        )
        return fixed_mask | sum(
            -(1 << pos) if pos == _BITS - 1 else 1 << pos for pos in positions
        )

    return [build_mask(table) for table in vectors]


def _find_spanning_edges(
    nodes: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to its component root, within each contiguous bucket of ``nodes``."""
    n_following = (
        np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes)
        - np.arange(len(nodes))
        - 1
    )
    indices = np.arange(len(nodes))
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, bucket_sizes.max()):
        indices = indices[n_following[indices] >= offset]
        diff_bits = (nodes[indices] ^ nodes[indices + offset]).view(np.uint64)
        matches = indices[np.bitwise_count(diff_bits) <= radius]
        edges.append(np.stack([matches, matches + offset]))
    roots = nodes[find_component_roots(len(nodes), *np.hstack(edges))]
    return nodes[nodes != roots], roots[nodes != roots]


def _verify_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for buckets in iter_slices(batch["members"], _MEMBERS_AT_ONCE):
            yield pa.record_batch(
                list(_find_spanning_edges(*flat(buckets), radius)), ["a", "b"]
            )


def _assign_buckets(
    members: DataFrame, fixed_masks: Sequence[int], radius: int
) -> DataFrame:
    """Assign each ``node`` to one bucket in every hash table covering the bits outside its ``mask``."""
    mask_families = (
        F.lit(np.array(build_covering_masks(radius, fixed_mask), np.int64))
        for fixed_mask in fixed_masks
    )
    covering_masks = F.map_from_arrays(
        F.lit(np.array(fixed_masks, np.int64)), F.array(*mask_families)
    )
    # Size partitions by the exploded row count (one per node and table), as input bytes underestimate the work.
    partitioned = members.repartition(
        choose_task_count(members.sparkSession, members.count() * 2 ** (radius + 1)),
        "node",
    )
    exploded = partitioned.select(
        "node", F.explode(covering_masks[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))


def find_hamming_edges(
    nodes: DataFrame, radius: int, scratch: ScratchTables
) -> DataFrame:
    """Return edges between bigint ``node`` values that give the same components as all pairs within ``radius``."""
    if not 0 <= radius <= 8:
        raise ValueError(
            "the radius must be from 0 to 8 bits, as each one doubles the tables"
        )
    # A bucket with at most `radius` unmasked bits cannot be split, but holds at most 2**radius nodes.
    max_bucket_size = max(MAX_BUCKET, 2**radius)
    members = (
        nodes.select("node").distinct().withColumn("mask", F.lit(0).cast("bigint"))
    )
    fixed_masks, edges_by_level = [0], []
    while fixed_masks:
        bucketed = _assign_buckets(scratch.stage(members), fixed_masks, radius)
        oversized = scratch.stage(
            bucketed.groupBy(*_BUCKET).count().filter(F.col("count") > max_bucket_size)
        )
        # Safe to collect: the masks depend only on the radius, so there are few regardless of data size.
        fixed_masks = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
        if fixed_masks:
            members = (
                lookup_join(bucketed, oversized, _BUCKET, ["node"], "left_semi")
                .select("node", "mask")
                .distinct()
            )
            bucketed = lookup_join(bucketed, oversized, _BUCKET, ["node"], "left_anti")
        buckets = (
            bucketed.repartition(*_BUCKET)
            .groupBy(*_BUCKET)
            .agg(F.collect_list("node").alias("members"))
        )
        candidate_buckets = buckets.filter(F.size("members") > 1).select(
            F.sort_array("members").alias("members")
        )
        edges_by_level.append(
            candidate_buckets.mapInArrow(
                partial(_verify_buckets, radius), "a bigint, b bigint"
            )
        )
    return reduce(DataFrame.union, edges_by_level)


def _cluster_documents(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    fingerprints = stage(
        docs.select(
            "doc_id",
            *named(row_key()),
            fingerprint("text", shingle_words).alias("node"),
        )
    )
    with ScratchTables(docs.sparkSession) as scratch:
        return with_components(
            fingerprints, find_hamming_edges(fingerprints, radius, scratch), "doc_id"
        )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are linked when their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest ID in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked like any others. Duplicate rows are each reported, rows with a null
    ID are linked but never supply the ``component_id``, and other columns are ignored.
    """
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), _BITS // 4, "0")).alias(
        "fingerprint"
    )
    return _cluster_documents(docs, shingle_words, radius).select(
        "doc_id", fingerprint_hex, "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the smallest ID, with all its columns."""
    duplicates = _cluster_documents(docs, shingle_words, radius).filter(
        "component_size > 1"
    )
    key_counts = stage(duplicates.groupBy("component", *ROW_KEY).count())
    canonical_keys = key_counts.groupBy("component").agg(
        F.min(F.struct(*ROW_KEY, "count")).alias("first")
    )
    canonical_keys = stage(canonical_keys.select("first.*"))
    keys_to_drop = stage(
        key_counts.join(
            canonical_keys.filter("count = 1"), ROW_KEY, "left_anti"
        ).select(*ROW_KEY)
    )
    deduped = join_lookup(docs, keys_to_drop, row_key(), "left_anti")
    if not (repeated_keys := canonical_keys.filter("count > 1")).isEmpty():
        deduped = deduped.unionByName(
            join_lookup(docs, repeated_keys, row_key(), "left_semi").dropDuplicates(
                ROW_KEY
            )
        )
    return deduped.select("row.*")
