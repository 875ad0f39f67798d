"""Exactly-once streaming sinks backed by plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ticketloom.operators.ranking import top_per_group
from ticketloom.operators.small_tables import empty_table
from ticketloom.sources.workspace import Output, Workspace

_BEFORE_FIRST_BATCH = -1


class IncrementalView(Protocol):
    """Tables computed from their previous version and a micro-batch. `TABLE` names the result."""

    TABLE: str

    def begin(self, output: Output) -> None:
        """Write the initial tables before the first micro-batch."""

    def advance(self, previous: Output, batch: DataFrame, output: Output) -> None:
        """Apply the micro-batch to the previous version and write the updated tables."""


class UpsertView:
    """An incremental view that upserts the rows of an update-mode aggregate by key."""

    TABLE = "current"

    def __init__(self, schema: StructType, keys: Sequence[str]):
        self._schema, self._keys = schema, keys

    def begin(self, output: Output) -> None:
        """Initialize the view with an empty table."""
        output.write_table(
            self.TABLE, empty_table(output.workspace.spark, self._schema)
        )

    def advance(self, previous: Output, batch: DataFrame, output: Output) -> None:
        """Upsert the micro-batch, keeping the latest row for each key."""
        previous_df = previous.table(self.TABLE).withColumn("age", F.lit(1))
        combined_df = batch.withColumn("age", F.lit(0)).unionByName(previous_df)
        latest_df = top_per_group(combined_df, self._keys, ["age"], 1)
        output.write_table(self.TABLE, latest_df.select(self._schema.names))


def append_to_table(rows: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet append writer. The sink's metadata log prevents duplicates on retry."""
    return rows.writeStream.outputMode("append").format("parquet").option("path", path)


def create_view_writer(
    rows: DataFrame, view: IncrementalView, workspace: Workspace, name: str, stamp: str
) -> DataStreamWriter:
    """Return a writer that publishes a new version of the output `name` after each micro-batch.

    Each batch builds on the preceding batch's version, so writes are idempotent: a batch that Spark
    retries after a crash produces the same tables instead of double-counting rows.
    """
    versions: list[Output] = []

    def publish(batch_id: int, write: Callable[[Output], None]) -> Output:
        def build(output: Output) -> None:
            output.facts["batch"] = batch_id
            write(output)

        return workspace.publish(name, stamp, build)

    def get_prev_version(batch_id: int) -> Output:
        for output in workspace.versions(name, stamp):
            if output.facts["batch"] == batch_id - 1:
                return output
        if batch_id > 0:
            raise RuntimeError(
                f"{name} has lost its version from before batch {batch_id}."
            )
        return publish(_BEFORE_FIRST_BATCH, view.begin)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        versions.append(
            publish(batch_id, partial(view.advance, get_prev_version(batch_id), batch))
        )
        if len(versions) > 2:
            workspace.discard(versions.pop(0))

    if not any(workspace.versions(name, stamp)):
        publish(_BEFORE_FIRST_BATCH, view.begin)
    return rows.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if unset, stops after the available data."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
