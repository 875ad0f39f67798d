"""Tests that lookup joins return the same rows with and without broadcasting."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, setting
from ticketloom.operators import joins
from ticketloom.operators.joins import BROADCAST_SETTING, fits_broadcast
from ticketloom.operators.small_tables import collect_bounded
from ticketloom.plans import (
    features,
    features_sql,
    geography,
    geography_sql,
    streams,
    streams_sql,
)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("limit", [10**6, 500], ids=["broadcast", "hot keys split off"])
def test_lookup_join_matches_plain_join(spark, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    join_key = F.when(F.col("id") % 3 == 0, 4).when(
        F.col("id") % 3 == 1, F.col("id") % 50
    )
    fact_df = spark.range(600).select(join_key.alias("key"), "id")
    lookup_df = spark.range(60).select(
        (F.col("id") % 40).alias("key"), F.col("id").alias("value")
    )
    with setting(spark, BROADCAST_SETTING, limit):
        joined_df = joins.join_lookup(fact_df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))


def test_broadcast_size_check_includes_nested_values(spark):
    def make_nested_df(length):
        map_col = F.create_map(F.lit(1), F.array(F.repeat(F.lit("x"), length)))
        return spark.range(1).select(F.struct(map_col.alias("texts")).alias("nested"))

    with setting(spark, BROADCAST_SETTING, 1_000):
        assert fits_broadcast(make_nested_df(500))
        assert not fits_broadcast(make_nested_df(1_000))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.tfidf_terms, features_sql.TFIDF_TERMS),
        (geography.district_profiles, geography_sql.DISTRICT_PROFILES),
        (streams.stream_district_volume, streams_sql.DISTRICT_VOLUME),
    ],
    ids=["terms", "districts", "stream"],
)
def test_jobs_match_sql_with_broadcast_disabled(spark, small_data, workspace, job, sql):
    auto_broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    with setting(spark, BROADCAST_SETTING, 0), setting(spark, auto_broadcast_key, -1):
        assert_same_rows(job(spark, small_data, workspace), run_sql(small_data, sql))
