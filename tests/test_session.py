"""Tests for the Spark session settings that jobs apply and require."""

from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, run_sql, setting
from ticketloom.plans.resolution import resolution_hours
from ticketloom.plans.resolution_sql import RESOLUTION_HOURS
from ticketloom.session import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    configure_session,
    get_shared_dir,
)


def test_results_are_independent_of_session_time_zone(spark, small_data, workspace):
    with setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        hours_df = resolution_hours(spark, small_data, workspace)
        assert_same_rows(hours_df, run_sql(small_data, RESOLUTION_HOURS))


def test_default_arrow_batch_size_applies_only_when_unset(spark):
    with setting(spark, ARROW_BATCH_SETTING, "8m"):
        assert configure_session(spark).conf.get(ARROW_BATCH_SETTING) == "8m"
        spark.conf.unset(ARROW_BATCH_SETTING)
        assert (
            configure_session(spark).conf.get(ARROW_BATCH_SETTING) == ARROW_BATCH_SIZE
        )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
