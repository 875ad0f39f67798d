"""Versioned storage for the tables, models and summaries that jobs produce.

Each build of an output is written to a new directory, `<workspace>/<output>/v000001-<id>/`, and is
committed by writing a manifest next to it. A new version therefore replaces the previous one
atomically, a failed job leaves the previous version active, and earlier runs are never deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.session import run_concurrently
from ticketloom.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

MANIFEST_SUFFIX = ".manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass
class Output:
    """One version of an output: Parquet tables, JSON documents and metadata such as row counts.

    `stamp` is a cache key identifying the inputs and settings it was built from.
    """

    workspace: Workspace
    path: str
    stamp: str
    schemas: dict[str, dict] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def table_path(self, name: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.path}/{name}.parquet"

    def write_table(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table partitioned by `split_by` and read it back."""
        df.write.parquet(self.table_path(name), partitionBy=list(split_by))
        self.schemas[name] = df.schema.jsonValue()
        return self.table(name)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        tasks = [partial(self.write_table, name, df) for name, df in tables.items()]
        run_concurrently(self.workspace.spark, *tasks)

    def table(self, name: str) -> DataFrame:
        """Read a table with the schema and column order it was written with."""
        schema = StructType.fromJson(self.schemas[name])
        df = self.workspace.spark.read.schema(schema).parquet(self.table_path(name))
        return df.select(schema.names)

    def write_json(self, name: str, document: object) -> None:
        """Write a small JSON document."""
        content = json.dumps(document, indent=2, ensure_ascii=False)
        self.workspace.files.create(f"{self.path}/{name}.json", content.encode())

    def json(self, name: str) -> Any:
        """Read and parse a JSON document."""
        return json.loads(self.workspace.files.read(f"{self.path}/{name}.json"))


class Workspace:
    """Manage named, versioned outputs under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark)

    def ensure(
        self, name: str, stamp: str, build: Callable[[Output], object]
    ) -> Output:
        """Return the latest valid version if its `stamp` matches, otherwise build a new one."""
        output = self.latest(name)
        if output and output.stamp == stamp:
            log.info("%s is complete at %s", name, output.path)
            return output
        return self.publish(name, stamp, build)

    def ensure_table(
        self,
        name: str,
        stamp: str,
        build_df: Callable[[], DataFrame],
        split_by: Sequence[str] = (),
    ) -> Output:
        """Reuse or build an output with one table, `name`, recording its count in `facts`."""

        def build(output: Output) -> None:
            output.facts["rows"] = output.write_table(
                name, build_df(), split_by
            ).count()

        return self.ensure(name, stamp, build)

    def publish(
        self, name: str, stamp: str, build: Callable[[Output], object]
    ) -> Output:
        """Write a new version of the output with `build`, then commit its manifest."""
        version = 1 + max((version for version, _ in self._folders(name)), default=0)
        output = Output(
            self, f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}", stamp
        )
        self.files.create_folder(output.path)
        build(output)
        manifest = {
            "stamp": stamp,
            "published_at": datetime.now(timezone.utc).isoformat(),
            "content": self.files.fingerprint(output.path),
            "facts": output.facts,
            "schemas": output.schemas,
        }
        self.files.create(output.path + MANIFEST_SUFFIX, json.dumps(manifest).encode())
        row_count_suffix = (
            f" ({output.facts['rows']} rows)" if "rows" in output.facts else ""
        )
        log.info("wrote %s%s to %s", name, row_count_suffix, output.path)
        return output

    def names(self) -> list[str]:
        """Return the names of outputs with at least one version, committed or not."""
        return [name for name in self.files.children(self.root) if self._folders(name)]

    def latest(self, name: str) -> Output | None:
        """Return the latest valid version of an output, or None if there is none."""
        return next(self.versions(name), None)

    def versions(self, name: str, stamp: str | None = None) -> Iterator[Output]:
        """Yield committed, unmodified versions, newest first, optionally filtered by `stamp`."""
        for _, path in sorted(self._folders(name), reverse=True):
            manifest = self._manifest(path)
            is_match = manifest is not None and stamp in (None, manifest["stamp"])
            if is_match and manifest["content"] == self.files.fingerprint(path):
                yield Output(
                    self,
                    path,
                    manifest["stamp"],
                    manifest["schemas"],
                    manifest["facts"],
                )

    def discard(self, output: Output) -> None:
        """Delete a version only if this instance published it."""
        self.files.remove_if_own(output.path + MANIFEST_SUFFIX)
        self.files.remove_if_own(output.path)

    def _folders(self, name: str) -> list[tuple[int, str]]:
        output_dir = f"{self.root}/{name}"
        matches = map(_VERSION_PATTERN.fullmatch, self.files.children(output_dir))
        return [
            (int(match[1]), f"{output_dir}/{match[0]}") for match in matches if match
        ]

    def _manifest(self, path: str) -> dict | None:
        if not self.files.exists(path + MANIFEST_SUFFIX):
            return None
        try:
            return json.loads(self.files.read(path + MANIFEST_SUFFIX))
        except (ValueError, Py4JJavaError):
            log.warning("ignoring %s, whose manifest cannot be read", path)
            return None
