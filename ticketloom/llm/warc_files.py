"""Read plain or gzipped WARC files.

Spark lists the files and assigns them to tasks by size. Each task streams its files, so only a few
records are in memory at a time, regardless of file size.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.session import configure_session

_ROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "record": pa.binary(),
        "defect": pa.string(),
    }
)
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_LENGTH_LINE = re.compile(rb"content-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)
_CHUNK_BYTES = 2**20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files at a path as input for `parse_records`.

    The columns are `file`, a zero-based `record_no`, the uncompressed `record`, and `defect`,
    which is null or one of:

    - "cut off": the file ends mid-record, and the row contains the truncated record.
    - "no length": the row contains only the record header, and reading resumes at the next record.
    - "bad compression": `record` is null, and the rest of the file is unreadable.

    Bytes between records are skipped, and empty files produce no rows. Storage errors are not
    reported as defects: they fail the task so that Spark retries it.
    """
    reader = configure_session(spark).read.options(
        recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}"
    )
    files = reader.format("binaryFile").load(path).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from _read_batches(uri)

    return files.mapInArrow(read_partition, from_arrow_schema(_ROW_SCHEMA))


def _read_batches(uri: str) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
    with fs.open_input_stream(path, compression=None) as raw:
        stream = gzip.open(raw) if uri.endswith(".gz") else io.BufferedReader(raw)
        rows, batch_bytes = [], 0
        for record_no, (record, defect) in enumerate(_iter_records(stream)):
            rows.append(
                {
                    "file": uri,
                    "record_no": record_no,
                    "record": record,
                    "defect": defect,
                }
            )
            batch_bytes += len(record or b"")
            if batch_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes | None, str | None]]:
    try:
        while line := stream.readline(_CHUNK_BYTES):
            if _VERSION_LINE.fullmatch(line):
                yield _read_record(line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None, "bad compression"


def _read_record(version_line: bytes, stream: BinaryIO) -> tuple[bytes, str | None]:
    """Read one record and return it with its defect, if any.

    Content-Length determines where the record ends, because a payload may contain nested records.
    """
    chunks, remaining = [version_line], None
    while chunks[-1] not in (b"\r\n", b""):
        chunks.append(stream.readline(_CHUNK_BYTES))
        if remaining is None and (length_match := _LENGTH_LINE.fullmatch(chunks[-1])):
            remaining = int(length_match[1])
    while remaining and chunks[-1]:
        chunks.append(stream.read(min(remaining, _CHUNK_BYTES)))
        remaining -= len(chunks[-1])
    if not chunks[-1]:
        return b"".join(chunks), "cut off"
    return b"".join(chunks), "no length" if remaining is None else None
