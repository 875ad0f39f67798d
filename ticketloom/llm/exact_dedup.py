"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame APIs.

A text's key is its hash prefixed with a 1 bit. Each bucket covers the contiguous range of keys that
have its id as a binary prefix, and stores its entries in one page. The directory maps the first
`depth` bits of a key to its bucket. A bucket that exceeds its capacity splits on the next bit,
doubling the directory if necessary. An insert rewrites only the affected pages.

The hash is used only for partitioning. Each bucket's task compares texts byte for byte and resolves
hash collisions by chaining.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.llm.spread import find_hot_keys, salted_join
from ticketloom.llm.storage import new_scratch_path, scratch_folder, materialize
from ticketloom.llm.text import (
    fold_ascii_case,
    identity,
    filter_kept_documents,
    null_to_empty,
)
from ticketloom.operators.joins import broadcast_if_small
from ticketloom.operators.small_tables import empty_table
from ticketloom.session import configure_session
from ticketloom.sources.workspace import Output, Workspace

KEY_BITS = 62

# A bucket can hold at least this many keys regardless of text size. Otherwise, two very large
# texts could cause the directory to double repeatedly.
_MIN_KEYS_PER_BUCKET = 16

_ENTRY_SCHEMA = (
    "key bigint, text binary, keeper struct<doc_id: bigint, text: bigint>, group_size bigint, "
    "size bigint, link int, chain_length bigint, bucket bigint"
)


class HashIndex:
    """A persistent index of distinct texts, each with its row count and the document to keep.

    Texts are compared byte for byte after `normalise`. Always reopen a folder with the same
    `normalise` and `hash_text`. A bucket splits when its total text size exceeds `bucket_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        normalise: Callable[[Column], Column] = fold_ascii_case,
        hash_text: Callable[[Column], Column] = F.xxhash64,
        bucket_bytes: int = 32 * 2**20,
    ):
        self._spark = configure_session(spark)
        self._workspace = Workspace(
            spark, folder or new_scratch_path(spark, "hash-index")
        )
        self._normalise = normalise
        self._hash_text = hash_text
        self._bucket_bytes = bucket_bytes

    def buckets(self) -> DataFrame:
        """Return each `bucket` with its local `depth` and the `generation` containing its page."""
        if published := self._workspace.latest("buckets"):
            return published.table("buckets")
        root_exprs = (
            "id AS bucket",
            "0 AS depth",
            "CAST(NULL AS STRING) AS generation",
        )
        return self._spark.range(1, 2, numPartitions=1).selectExpr(*root_exprs)

    def entries(self, buckets: DataFrame | None = None) -> DataFrame:
        """Read the index entries for the given buckets, defaulting to all buckets."""
        buckets = self.buckets() if buckets is None else buckets
        pages = [empty_table(self._spark, StructType.fromDDL(_ENTRY_SCHEMA))]
        for (generation,) in buckets.select("generation").dropna().distinct().collect():
            active_buckets = buckets.filter(F.col("generation") == generation).select(
                "bucket"
            )
            stored_entries = self._spark.read.schema(_ENTRY_SCHEMA).parquet(
                self._pages(generation)
            )
            pages.append(
                stored_entries.join(
                    broadcast_if_small(active_buckets), "bucket", "semi"
                )
            )
        return reduce(DataFrame.unionByName, pages)

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert documents and return each row's deduplication result against the whole index.

        The output columns are `doc_id`, `identity`, `keep_id` (the largest id in the duplicate
        group), `group_size` (the group's row count), `kept`, and `text_sha256` (the hash of the
        normalised text). Null and empty texts are equal, and null ids rank lowest. Repeated rows
        count as duplicates and get the same result. An interrupted insert leaves the index unchanged.
        """
        text = F.col("text")
        key = F.shiftrightunsigned(self._hash_text(text), 64 - KEY_BITS) + 2**KEY_BITS
        texts = documents.select(
            identity().alias("identity"),
            self._normalise(null_to_empty()).cast("binary").alias("text"),
        )
        hashed_texts = texts.withColumns(
            {
                "key": key,
                "size": F.length(text).cast("long"),
                "text_sha256": F.sha2(text, 256),
            }
        )
        with scratch_folder(self._spark, "texts") as scratch_dir:
            rows = materialize(hashed_texts, f"{scratch_dir}/rows")
            return materialize(_build_dedup_results(rows, self._add(rows)))

    def _add(self, rows: DataFrame) -> DataFrame:
        """Upsert rows, publish the updated index and return the entries of the rewritten pages."""
        by_key = rows.groupBy("key")
        key_stats = materialize(
            by_key.agg(F.count("*").alias("count"), F.max("size").alias("size"))
        )
        buckets = self.buckets()
        affected_buckets = materialize(
            buckets.join(
                _assign_buckets(key_stats, buckets).select("bucket").distinct(),
                "bucket",
            )
        )
        existing_entries = self.entries(affected_buckets)
        key_sizes = (
            key_stats.select("key", "size")
            .union(existing_entries.select("key", "size"))
            .distinct()
        )
        new_buckets = materialize(
            self._split(affected_buckets, _assign_buckets(key_sizes, affected_buckets))
        )

        generation = f"pages-{uuid.uuid4().hex[:12]}"
        new_entries = _preaggregate_hot_texts(rows, key_stats)
        bucketed_entries = _assign_buckets(
            new_entries.unionByName(existing_entries.select(new_entries.columns)),
            new_buckets,
        )
        pages = materialize(
            _owned_entries(bucketed_entries),
            self._pages(generation),
            split_by=["bucket"],
        )

        def write_buckets(output: Output) -> None:
            rewritten_buckets = new_buckets.withColumn("generation", F.lit(generation))
            output.write_table(
                "buckets",
                buckets.join(affected_buckets, "bucket", "anti").union(
                    rewritten_buckets
                ),
            )

        self._workspace.publish("buckets", generation, write_buckets)
        return pages

    def _split(self, buckets: DataFrame, key_sizes: DataFrame) -> DataFrame:
        """Split buckets until the given keys fit within capacity, and return the resulting buckets."""
        capacity = self._bucket_bytes
        load = F.least(F.col("size") + 1, F.lit(capacity // _MIN_KEYS_PER_BUCKET))
        depth = _get_global_depth(buckets)
        # Double the directory until no slot exceeds capacity. Each doubling at best halves the load.
        while True:
            slots = key_sizes.groupBy(
                _prefix("key", KEY_BITS, depth).alias("slot"), "depth"
            )
            slots = materialize(slots.agg(F.sum(load).alias("load")))
            max_load = slots.agg(F.max("load")).first()[0] or 0
            if max_load <= capacity:
                break
            depth = min(KEY_BITS, depth + math.ceil(math.log2(max_load / capacity)))

        # Split each oversized bucket, along with any descendants that still exceed capacity.
        levels = slots.withColumn("depth", F.explode(F.sequence("depth", F.lit(depth))))
        oversized_buckets = (
            levels.groupBy(_prefix("slot", depth, "depth").alias("bucket"), "depth")
            .agg(F.sum("load").alias("load"))
            .filter(F.col("load") > capacity)
        )
        child_buckets = oversized_buckets.select(
            F.explode(F.array(2 * F.col("bucket"), 2 * F.col("bucket") + 1)),
            F.col("depth") + 1,
        )
        return (
            buckets.select("bucket", "depth")
            .union(child_buckets)
            .join(oversized_buckets, "bucket", "anti")
        )

    def _pages(self, generation: str) -> str:
        return f"{self._workspace.root}/{generation}"


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the `HashIndex.insert` results for the documents in a new index, ignoring ASCII case."""
    return HashIndex(documents.sparkSession).insert(documents)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per `find_exact_duplicates` group, preserving the input columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))


def _prefix(col_name: str, bits: int, depth: int | str) -> Column:
    """Return a value's leading 1 bit and the first `depth` of the `bits` bits that follow it."""
    return F.expr(f"shiftright({col_name}, {bits} - {depth})")


def _get_global_depth(buckets: DataFrame) -> int:
    return buckets.agg(F.max("depth")).first()[0] or 0


def _assign_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Look up each `key` in the directory and add its `bucket` and local `depth`."""
    depth = _get_global_depth(buckets)
    start, end = (
        F.expr(f"shiftleft(bucket + {offset}, {depth} - depth)") for offset in (0, 1)
    )
    directory = buckets.select(
        "bucket", "depth", F.explode(F.sequence(start, end - 1)).alias("slot")
    )
    rows_with_slot = rows.withColumn("slot", _prefix("key", KEY_BITS, depth))
    return rows_with_slot.join(broadcast_if_small(directory), "slot").drop("slot")


def _merged() -> list[Column]:
    return [F.max("keeper").alias("keeper"), F.sum("group_size").alias("group_size")]


def _preaggregate_hot_texts(rows: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Convert rows to index entries, pre-aggregating hot keys before the shuffle to reduce skew."""
    initial_count = F.lit(1).cast("long").alias("group_size")
    entries = rows.select(
        "key", "text", F.col("identity").alias("keeper"), initial_count
    )
    hot_keys = F.broadcast(find_hot_keys(key_stats).select("key"))
    if hot_keys.isEmpty():
        return entries
    preaggregated = (
        entries.join(hot_keys, "key", "semi").groupBy("key", "text").agg(*_merged())
    )
    return entries.join(hot_keys, "key", "anti").union(preaggregated)


def _owned_entries(bucketed_entries: DataFrame) -> DataFrame:
    """Repartition by bucket, merge entries with identical text and chain hash collisions."""
    merged = (
        bucketed_entries.repartition("bucket")
        .groupBy("bucket", "key", "text")
        .agg(*_merged())
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("text")
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return merged.withColumns(
        {
            "size": F.length("text").cast("long"),
            "link": F.row_number().over(chain_window) - 1,
            "chain_length": F.count("*").over(full_chain_window),
        }
    )


def _build_dedup_results(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Join the newly inserted rows to their index entries to build the deduplication results."""
    # A chain of length 1 means all texts with that key compared equal, so joining on the key is safe.
    collision_free_entries = entries.filter("chain_length = 1").select(
        "key", "keeper", "group_size"
    )
    joined = salted_join(
        rows.select("key", "identity", "text_sha256"),
        collision_free_entries,
        "key",
        "inner",
    )
    joined = joined.drop("key")
    colliding_entries = entries.filter("chain_length > 1")
    if not colliding_entries.isEmpty():
        colliding_keys = broadcast_if_small(
            colliding_entries.filter("link = 0").select("key")
        )
        colliding_rows = materialize(
            rows.join(colliding_keys, "key", "semi").select(
                "text", "identity", "text_sha256"
            )
        )
        joined_on_text = salted_join(
            colliding_rows,
            colliding_entries.select("text", "keeper", "group_size"),
            "text",
        )
        joined = joined.unionByName(joined_on_text.drop("text"))
    return joined.select(
        "identity.doc_id",
        "identity",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("identity") == F.col("keeper")).alias("kept"),
        "text_sha256",
    )
