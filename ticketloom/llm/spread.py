"""Skew-resistant sorts and joins that avoid sending an entire table or hot key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal
from ticketloom.llm.storage import materialize
from ticketloom.operators.joins import HOT_KEYS, broadcast_if_small

# Keys with fewer rows are not worth salting, even if they are among the most frequent.
MIN_HOT_ROWS = 100


def in_all_tasks(rows: DataFrame, key: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small, CPU-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def partition_by_range(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and materialize the rows, recording each partition id in `_range`."""
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    within: str | None = None,
) -> DataFrame:
    """Add a per-group running total for each entry in `weights`, excluding the current row.

    Each range partition is summed independently. Only its first group can have started in an
    earlier partition, so the broadcast table of offsets has at most one row per partition.
    """
    grouped = rows.withColumn("_group", F.col(within) if within else F.lit(0))
    partitioned = partition_by_range(grouped, "_group", *order_by)
    offset_window = _preceding_rows(Window.partitionBy("_group").orderBy("_range"))
    offsets = (
        partitioned.groupBy("_range", "_group")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            F.struct("_range", "_group").alias("_into"),
            F.struct(
                *(F.sum(name).over(offset_window).alias(name) for name in weights)
            ).alias("_carried"),
            F.count("*").over(offset_window).alias("_ranges"),
        )
        .filter("_ranges > 0")
    )
    join_condition = F.struct("_range", "_group") == F.col("_into")
    joined = partitioned.join(F.broadcast(offsets), join_condition, "left")
    local_window = _preceding_rows(
        Window.partitionBy("_range", "_group").orderBy(*order_by)
    )
    totals = {
        name: F.zeroifnull(F.sum(weight).over(local_window))
        + F.zeroifnull(f"_carried.{name}")
        for name, weight in weights.items()
    }
    return joined.withColumns(totals).drop("_range", "_group", *offsets.columns)


def find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the hot keys from a table of `key` and `count`, limited to the top HOT_KEYS."""
    frequent_keys = counts.filter(F.col("count") >= MIN_HOT_ROWS).select("key", "count")
    return materialize(frequent_keys.orderBy(F.desc("count"), "key").limit(HOT_KEYS))


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table of any size with one row per key. `how` is "left" or "inner".

    A hot key with n fact rows is spread over sqrt(n) salt values, and its lookup row is replicated
    for each. `facts` is scanned twice, so it should be materialized.
    """
    hot_keys = find_hot_keys(facts.groupBy(F.xxhash64(key).alias("key")).count())
    salt_counts = F.broadcast(
        hot_keys.select(F.col("key").alias("_hot"), F.ceil(F.sqrt("count")).alias("_n"))
    )
    num_salts = F.coalesce("_n", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(salt_counts, F.xxhash64(key) == F.col("_hot"), "left")
        return joined.withColumn("_slice", salt).drop("_hot", "_n")

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*facts.columns), num_salts))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_facts.join(salted_lookup, [key, "_slice"], how).drop("_slice")


def select_one_per_identity(
    rows: DataFrame, identity: Column, identity_counts: DataFrame
) -> DataFrame:
    """Return one row per `identity` in `identity_counts`, whose `count` is its number of rows.

    Wide rows are not shuffled if the identities are small enough to broadcast, and only rows with
    a duplicated identity are aggregated.
    """
    identity_counts = materialize(identity_counts.select("identity", "count"))
    packed = rows.select(identity.alias("identity"), F.struct("*").alias("row"))

    def filter_by_identity(identities: DataFrame) -> DataFrame:
        return packed.join(
            broadcast_if_small(identities.select("identity")), "identity", "semi"
        )

    selected = filter_by_identity(identity_counts.filter("count = 1"))
    duplicates = identity_counts.filter("count > 1")
    if not duplicates.isEmpty():
        representative = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        selected = selected.union(
            filter_by_identity(duplicates).groupBy("identity").agg(representative)
        )
    return selected.select("row.*")


def floor_index(bounds: Sequence[str | int], data_type: str, value: Column) -> Column:
    """Binary search for the index of the last bound <= `value`, or 0 if there is none.

    `bounds` must be in ascending order and are cast to `data_type`.
    """
    bounds_array = complex_literal(list(map(str, bounds)), "array<string>").cast(
        f"array<{data_type}>"
    )
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance) if bounds else F.lit(0)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
