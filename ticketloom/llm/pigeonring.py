"""Hamming-distance similarity search over 64-bit fingerprints using the pigeonring principle.

Partition the bits into a ring of d + 1 segments. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / (d + 1) bits (Qin and Xiao, 2018). The starting segment matches exactly, so it serves as the
bucket key. Longer chains prune candidate pairs before the full Hamming distance is computed.

Buckets too large for pairwise comparison are split recursively, using a new ring over the bits that
vary within the bucket. This bounds the group size per task without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.components import merge_components
from ticketloom.llm.spread import salted_join
from ticketloom.llm.storage import materialize
from ticketloom.operators.joins import fits_broadcast

MAX_BUCKET_SIZE = 2_048

_EDGES_PER_BATCH = 500_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges spanning the components of `fingerprint` values linked within `max_distance`.

    A bucket of n fingerprints emits fewer than n edges, regardless of how many pairs match.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    num_segments = max_distance + 1
    bit_masks = np.left_shift(1, np.arange(64, dtype=np.int64))
    initial_ring = F.lit(
        np.int64([segment.sum() for segment in np.array_split(bit_masks, num_segments)])
    )
    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.withColumns({"bucket": F.lit(0), "ring": initial_ring})

    leaf_entries = []
    while True:
        entries = materialize(_assign_buckets(pending, num_segments))
        oversized = materialize(
            _find_oversized_buckets(entries, num_segments, max_bucket_size)
        )
        if oversized.isEmpty():
            break
        if fits_broadcast(oversized):
            entries = entries.join(F.broadcast(oversized), "bucket", "left")
        else:
            entries = materialize(salted_join(entries, oversized, "bucket"))
        leaf_entries.append(entries.filter(F.col("ring").isNull()).drop("ring"))
        pending = entries.filter(F.col("ring").isNotNull())

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_batch in _rebatch_by_bucket(batches):
            yield _build_bucket_edges(bucket_batch, max_distance)

    buckets = reduce(DataFrame.unionByName, leaf_entries, entries).repartition("bucket")
    return buckets.sortWithinPartitions("bucket").mapInArrow(
        generate_edges, "left bigint, right bigint"
    )


def filter_by_chains(
    diff_bits: np.ndarray, chain_masks: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of candidate pairs within the distance threshold of every chain.

    `diff_bits` holds the XOR of each pair. `chain_masks[l - 1][row]` masks the first l segments of
    a row's ring, and `row_indices` maps each pair to its row.
    """
    num_segments = len(chain_masks)
    candidates = np.arange(len(diff_bits))
    for length in range(2, num_segments):
        threshold = length * (num_segments - 1) // num_segments
        passing = np.flatnonzero(
            np.bitwise_count(diff_bits & chain_masks[length - 1][row_indices])
            <= threshold
        )
        candidates = candidates[passing]
        diff_bits = diff_bits[passing]
        row_indices = row_indices[passing]
    return candidates


def _assign_buckets(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Return a row per fingerprint and starting segment, with its bucket and rotated `segments`."""
    exploded = fingerprints.select("*", F.posexplode("ring").alias("start", "segment"))
    return exploded.select(
        F.xxhash64(
            "bucket", "start", F.col("fingerprint").bitwiseAND(F.col("segment"))
        ).alias("bucket"),
        "fingerprint",
        F.slice(F.concat("ring", "ring"), F.col("start") + 1, num_segments).alias(
            "segments"
        ),
    )


def _find_oversized_buckets(
    entries: DataFrame, num_segments: int, max_bucket_size: int
) -> DataFrame:
    """Return the buckets to split, each with a `ring` that has a varying bit in every segment."""
    varying_mask = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), varying_mask
    )
    oversized = bucket_stats.filter(
        (F.col("size") > max_bucket_size) & (F.bit_count("varying") >= num_segments)
    )
    varying_bits = F.expr("filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)")

    def build_segment_mask(index: int) -> Column:
        segment_bits = f"filter(bits, (bit, rank) -> rank % {num_segments} = {index})"
        return F.expr(
            f"aggregate({segment_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
        )

    ring = F.array(*map(build_segment_mask, range(num_segments)))
    return oversized.withColumn("bits", varying_bits).select(
        "bucket", ring.alias("ring")
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no bucket spans two batches. The input must be sorted by bucket."""
    remainder = None
    for batch in batches:
        rows = (
            pa.table(batch)
            if remainder is None
            else pa.concat_tables([remainder, pa.table(batch)])
        )
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        remainder = rows[last_bucket_start:]
        if last_bucket_start:
            yield rows[:last_bucket_start]
    if remainder is not None:
        yield remainder


def _build_bucket_edges(entries: pa.Table, max_distance: int) -> pa.RecordBatch:
    buckets = entries["bucket"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    segment_masks = (
        entries["segments"].combine_chunks().flatten().to_numpy().view(np.uint64)
    )
    chain_masks = np.bitwise_or.accumulate(
        segment_masks.reshape(len(bits), -1).T.copy()
    )

    row_indices = roots = np.arange(len(bits))
    remaining_in_bucket = (
        np.searchsorted(buckets, buckets, side="right") - row_indices - 1
    )
    max_offset = remaining_in_bucket.max()
    edge_buffer = []
    num_buffered = 0
    # Each iteration compares every row with the one `offset` positions later in the same bucket.
    for offset in range(1, max_offset + 1):
        row_indices = row_indices[remaining_in_bucket[row_indices] >= offset]
        diff_bits = bits[row_indices] ^ bits[row_indices + offset]
        candidates = filter_by_chains(diff_bits, chain_masks, row_indices)
        matched = row_indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        edge_buffer.append(np.stack([matched, matched + offset]))
        num_buffered += len(matched)
        if num_buffered > _EDGES_PER_BATCH or offset == max_offset:
            roots = merge_components(roots, *np.hstack(edge_buffer))
            edge_buffer = []
            num_buffered = 0
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"left": fingerprints[is_non_root], "right": fingerprints[roots[is_non_root]]}
    )
