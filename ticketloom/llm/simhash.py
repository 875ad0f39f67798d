"""Near-duplicate detection with SimHash. Texts are scanned once and only numbers are shuffled."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticketloom.llm.components import connected_components
from ticketloom.llm.pigeonring import MAX_BUCKET_SIZE, find_spanning_edges
from ticketloom.llm.spread import salted_join
from ticketloom.llm.storage import materialize
from ticketloom.llm.text import identity, filter_kept_documents, utf8
from ticketloom.session import configure_session

# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `identity`, `fingerprint`, `component_id` (the group's
    smallest id), `group_size` (its row count) and `kept` (true for the document with that id).
    Texts with no words have fingerprint 0 and are matched like any other. Null ids sort last, and
    duplicate rows get the same result. `max_bucket_size` affects partitioning, never the result.
    """
    configure_session(documents.sparkSession)

    @F.arrow_udf("bigint")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprints = materialize(
        documents.select(
            identity().alias("identity"),
            compute_fingerprint(utf8()).alias("fingerprint"),
        )
    )
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance, max_bucket_size)
    )
    clustered = salted_join(
        fingerprints, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    clustered = materialize(
        clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    )

    representative = F.min_by(
        "identity", F.struct(F.col("identity.doc_id").isNull(), "identity")
    )
    groups = clustered.groupBy("root").agg(
        representative.alias("first"), F.count("*").alias("group_size")
    )
    return salted_join(clustered, groups, "root", "inner").select(
        "identity.doc_id",
        "identity",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (F.col("identity") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per `find_near_duplicates` group, with its columns unchanged."""
    groups = find_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return filter_kept_documents(documents, groups)
