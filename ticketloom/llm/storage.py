"""Scratch storage for intermediate tables in a directory shared by all executors."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ticketloom.session import configure_session, get_shared_dir
from ticketloom.sources.files import HadoopFileSystem

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    app_dir = f"{get_shared_dir(configure_session(spark))}/ticketloom/{spark.sparkContext.applicationId}"
    return f"{app_dir}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared scratch directory for large intermediate tables and delete it on exit."""
    fs = HadoopFileSystem(spark)
    path = new_scratch_path(spark, purpose)
    fs.create_folder(path)
    try:
        yield path
    finally:
        fs.remove_if_own(path)


def materialize(
    df: DataFrame, path: str | None = None, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back to truncate its lineage.

    Unlike a checkpoint, the result supports column pruning.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=list(split_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this block, unless already configured.

    Otherwise shuffle files remain until garbage collection and accumulate across passes.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with cloudpickle so that executors do not need this library installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return an existing directory's fully qualified URI, so tasks open the same path as Spark."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    uri = (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .resolvePath(hadoop_path)
        .toUri()
    )
    scheme, _, rest = uri.toASCIIString().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
