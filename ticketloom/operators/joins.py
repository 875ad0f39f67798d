"""Joins that check the size of the small side before broadcasting it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ticketloom.functions.expressions import total

BROADCAST_SETTING = "spark.ticketloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Outside the HOT_KEYS most frequent keys, no key can account for more than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000

# A stream's hot keys are not known in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 8

_ROW_OVERHEAD_BYTES = 32


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table in bytes."""
    row_bytes = (
        _estimate_value_bytes(F.struct(*table.columns), table.schema)
        + _ROW_OVERHEAD_BYTES
    )
    return table.agg(total(row_bytes)).first()[0]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    threshold = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return estimate_table_bytes(table) <= threshold


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Intended for joins without key skew."""
    return F.broadcast(table) if fits_broadcast(table) else table


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a fact table with skewed join keys to a lookup table with few rows per key.

    A small lookup is broadcast. For a larger one, only the rows for the most frequent keys are
    broadcast; the remaining keys, which cannot be hot, use a shuffle join. Streaming facts use a
    salted join instead of this split.

    `how` is "left", "inner", "semi" or "anti", and `where` is an extra join condition. The lookup
    is read more than once, so it should be a stored or checkpointed table.
    """
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(lookup), keys, how, where)
    if facts.isStreaming:
        salted_facts = facts.withColumn(
            "_salt", F.pmod(F.hash(*facts.columns), STREAM_SALT_BUCKETS)
        )
        salted_lookup = lookup.withColumn(
            "_salt", F.explode(F.lit(list(range(STREAM_SALT_BUCKETS))))
        )
        return _join(salted_facts, salted_lookup, [*keys, "_salt"], how, where).drop(
            "_salt"
        )

    # Struct comparison treats null fields as equal, so a hot null key is split off as well.
    join_key = F.struct(*keys)
    key_counts = (
        facts.groupBy(join_key.alias("_hot")).count().orderBy(F.desc("count"), "_hot")
    )
    hot_keys = broadcast_if_small(
        key_counts.limit(HOT_KEYS).select("_hot").checkpoint()
    )
    is_hot = join_key == F.col("_hot")
    hot_lookup = broadcast_if_small(lookup.join(hot_keys, is_hot, "semi").checkpoint())
    return _join(
        facts.join(hot_keys, is_hot, "semi"), hot_lookup, keys, how, where
    ).unionByName(_join(facts.join(hot_keys, is_hot, "anti"), lookup, keys, how, where))


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value within a Spark row."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind.fields
            ),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes
