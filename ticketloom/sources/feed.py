"""Read and write the ticket feed, a watched directory where new tickets arrive as CSV files."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.sources.files import HadoopFileSystem, literal_path
from ticketloom.sources.tables import CSV_DIALECT, SCHEMAS

# An unquoted empty field is null and a quoted one is an empty string. Spark only distinguishes them
# when nullValue is non-empty, so use a Unicode noncharacter that should never appear in text.
_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\uffff", "enforceSchema": False}
_WRITE_OPTIONS = {**CSV_DIALECT, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_MIN_FILES = 3
_MAX_FILE_ROWS = 50_000


def get_feed_schema(labelled: bool = True) -> StructType:
    """Return the feed schema, including the `problem` label column only if `labelled`."""
    fields = StructType.fromDDL(SCHEMAS["ticket_feed"])
    return StructType(
        [field for field in fields if labelled or field.name != "problem"]
    )


def read_feed_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Read the directory as a stream. A header that does not match the schema fails the query."""
    reader = spark.readStream.schema(schema).options(**_READ_OPTIONS)
    return reader.option("maxFilesPerTrigger", files_per_batch).csv(folder)


def read_feed(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read a feed directory or a list of feed files as a batch DataFrame."""
    escaped_paths = list(
        map(literal_path, [paths] if isinstance(paths, str) else paths)
    )
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(escaped_paths)


def get_committed_files(
    spark: SparkSession, checkpoint: str, after: int
) -> tuple[int, list[str]]:
    """Return the last committed batch ID and the input files committed after batch `after`."""
    commits = HadoopFileSystem(spark).children(f"{checkpoint}/commits")
    last_id = max((int(name) for name in commits if name.isdigit()), default=after)
    if last_id <= after:
        return last_id, []
    file_log = spark.read.schema("path string, batchId bigint").json(
        f"{checkpoint}/sources/0"
    )
    files = (
        file_log.filter(file_log.batchId.between(after + 1, last_id))
        .select("path")
        .distinct()
    )
    return last_id, [unquote(file.path) for file in files.collect()]


def write_feed(tickets: DataFrame, folder: str) -> int:
    """Write an archived feed as multiple CSV files for replay and return the row count."""
    row_count = tickets.count()
    rows_per_file = min(_MAX_FILE_ROWS, math.ceil(row_count / _MIN_FILES))
    tickets.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(folder)
    return row_count
