"""Test that running totals and joins stay exact when a hot key is split across partitions."""

from itertools import accumulate

from pyspark.sql import functions as F

from tests.support import setting
from ticketloom.llm.spread import (
    partition_by_range,
    salted_join,
    floor_index,
    with_running_totals,
)


def make_skewed_df(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 100)
    return spark.range(4_000).withColumn("key", key.cast("long"))


def test_running_totals_accumulate_across_partitions_per_group(spark, many_tasks):
    rows = with_running_totals(
        make_skewed_df(spark), ["id"], {"before": F.col("id")}, "key"
    ).collect()
    for key in {row.key for row in rows}:
        ids, totals = zip(
            *sorted((row.id, row.before) for row in rows if row.key == key)
        )
        assert list(totals) == [0, *accumulate(ids[:-1])]
    assert len(rows) == 4_000


def test_range_partitioning_splits_hot_key(spark, many_tasks):
    sizes = (
        partition_by_range(make_skewed_df(spark), "key", "id")
        .groupBy("_range")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 1_000


def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks):
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = salted_join(make_skewed_df(spark), lookup_df, "key")
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(4_000))
    assert all(
        row.value == (-row.key if row.key in range(50) else None) for row in rows
    )
    assert len({row.task for row in rows if row.key == 0}) > 4


def test_floor_index_finds_last_bound_at_or_below_value(spark):
    rows = (
        spark.range(10)
        .select(floor_index([2, 4, 4, 7, 8], "int", F.col("id")))
        .collect()
    )
    assert [index for (index,) in rows] == [0, 0, 0, 0, 2, 2, 2, 3, 4, 4]
