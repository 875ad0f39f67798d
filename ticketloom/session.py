"""SparkSession configuration and helpers shared by all jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds its own JARs, and a per-session class loader adds startup latency to every query.
    "spark.sql.artifact.isolation.enabled": "false",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tickets contain placeholder dates before 1900, which must be stored without rebasing.
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}

# An Arrow batch of embeddings is 15 MB by default. Sending these in both directions at once can
# overrun the socket buffers between the JVM and a Python worker, stalling the task on some kernels.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "1m"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ticketloom")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC and, if unset, a small Arrow batch size and checkpoint directory."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.mkdtemp(prefix="ticketloom-")


def get_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM in bytes."""
    return spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session with the same config plus `overrides`, isolating them from other jobs."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if spark.conf.isModifiable(name) or name.startswith("spark.ticketloom."):
            new_session.conf.set(name, value)
    return new_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so that their tasks use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
