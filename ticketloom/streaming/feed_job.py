"""Run streaming queries over the feed, storing checkpoints and output in the project workspace."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketloom.project import Project
from ticketloom.session import clone_session
from ticketloom.sources.feed import (
    get_committed_files,
    get_feed_schema,
    read_feed,
    read_feed_stream,
    write_feed,
)
from ticketloom.sources.files import digest
from ticketloom.sources.workspace import Output
from ticketloom.streaming import sinks

log = logging.getLogger(__name__)

# The streaming counts have low key cardinality and are partially aggregated before the shuffle, so
# state stays small at any volume. Each extra partition adds a state store commit per micro-batch.
STATE_PARTITIONS = 4

# Each micro-batch publishes a view, and each file is read by one task. All replay files are
# available up front, so larger replays read more files in parallel instead of adding batches.
REPLAY_BATCHES = 8

# How often a running query records the row count of its committed input files.
_COUNT_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class Watch:
    """Source directory, trigger interval and maximum number of files per micro-batch.

    If `folder` is unset, the ticket_feed table is replayed. If `interval` is unset, the query stops
    after processing the available files. `files_per_batch` defaults to one, except for replays into
    an incremental view, which are sized to finish within `REPLAY_BATCHES` batches.
    """

    folder: str | None = None
    interval: str | None = None
    files_per_batch: int | None = None


class FeedStreamingJob:
    """A named streaming job that exposes its source DataFrame as `feed`.

    On a watched directory, the checkpoint is reused across model and lookup table updates, and a
    new one starts only when `settings` change. A replay also starts a new checkpoint when the
    `input_stamp` cache key changes. With `file_by_file`, replays default to one file per batch too,
    unless `watch.files_per_batch` is set.
    """

    def __init__(
        self,
        project: Project,
        name: str,
        watch: Watch,
        input_stamp: str,
        *,
        labelled: bool = True,
        file_by_file: bool = False,
        settings: object = None,
        state_partitions: int | None = None,
    ):
        self._project = project
        self._name = name
        self._interval = watch.interval
        self._schema = get_feed_schema(labelled)
        if watch.folder:
            self._folder = watch.folder.rstrip("/")
            self._replayed_rows = None
            self._stamp = digest(self._folder, settings)
        else:
            replay = self._ensure_replay(
                "feed_files" if labelled else "unlabelled_feed_files"
            )
            self._folder = f"{replay.path}/feed"
            self._replayed_rows = replay.facts["rows"]
            self._stamp = digest(self._folder, settings, input_stamp)
        self.home = f"streams/{name}/{self._stamp}"
        spark = project.spark
        if state_partitions:
            spark = clone_session(
                spark, {"spark.sql.shuffle.partitions": state_partitions}
            )
        files_per_batch = watch.files_per_batch
        if files_per_batch is None:
            files_per_batch = (
                1 if watch.folder or file_by_file else self._replay_share()
            )
        self.feed = read_feed_stream(spark, self._folder, self._schema, files_per_batch)

    def append(self, df: DataFrame) -> DataFrame:
        """Append one row per ticket, reconcile input and output counts, and return the table."""
        path = self._path("output.parquet")
        query = self._start(sinks.append_to_table(df, path))
        while not query.awaitTermination(_COUNT_TIMEOUT_SECONDS):
            self._rows_in()
        output_df = self._project.spark.read.schema(df.schema).parquet(path)
        rows_out = output_df.count()
        rows_in = self._rows_in(rows_out)
        if rows_out != rows_in:
            raise RuntimeError(
                f"{self._name} was given {rows_in} rows but stored {rows_out}."
            )
        log.info("%d rows came in, and %s holds as many", rows_in, path)
        return output_df

    def maintain(self, df: DataFrame, view: sinks.IncrementalView) -> DataFrame:
        """Publish the view after each micro-batch and return the final version of its table."""
        workspace = self._project.workspace
        writer = sinks.create_view_writer(df, view, workspace, self._name, self._stamp)
        self._start(writer).awaitTermination()
        return next(workspace.versions(self._name, self._stamp)).table(view.TABLE)

    def upsert(self, aggregate_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate into a table by `keys` and return the table."""
        return self.maintain(aggregate_df, sinks.UpsertView(aggregate_df.schema, keys))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return sinks.start(writer, self._path("checkpoint"), self._interval)

    def _path(self, name: str) -> str:
        return f"{self._project.workspace.root}/{self.home}/{name}"

    def _rows_in(self, rows_out: int | None = None) -> int | None:
        """Return the input row count of all committed batches, persisting the running total.

        Input files can be archived once counted. If any were removed earlier, their row count is
        unknown, so the total is reset to `rows_out`, or None is returned if that is not given.
        """
        if self._replayed_rows is not None:
            return self._replayed_rows
        workspace = self._project.workspace
        name = f"{self.home}/rows_in"
        previous = workspace.latest(name)
        prev_id, total = (
            (previous.facts["batch"], previous.facts["total"]) if previous else (-1, 0)
        )
        last_id, files = get_committed_files(
            workspace.spark, self._path("checkpoint"), prev_id
        )
        if not files:
            return total
        if all(map(workspace.files.exists, files)):
            total += read_feed(workspace.spark, files, self._schema).count()
        elif rows_out is None:
            return None
        else:
            log.warning(
                "%s cannot check batches whose files were archived too early",
                self._name,
            )
            total = rows_out
        workspace.publish(
            name, "", lambda output: output.facts.update(batch=last_id, total=total)
        )
        if previous:
            workspace.discard(previous)
        return total

    def _replay_share(self) -> int:
        n_files = sum(
            name.endswith(".csv") for name in self._project.files.children(self._folder)
        )
        return max(1, math.ceil(n_files / REPLAY_BATCHES))

    def _ensure_replay(self, name: str) -> Output:
        project = self._project

        def build(output: Output) -> None:
            tickets = project.table("ticket_feed").select(self._schema.names)
            output.facts["rows"] = write_feed(tickets, f"{output.path}/feed")

        return project.workspace.ensure(name, project.stamp("ticket_feed"), build)
