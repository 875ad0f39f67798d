"""Input table schemas and helpers to locate and read tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.files import HadoopFileSystem
from ticketloom.sources.geojson import POLYGONS_TYPE, read_districts

# Raw ticket extracts have varying schemas, so their columns are read from the files.
RAW_SOURCES = ("tickets_current", "tickets_historic")

# Tables of paginated API responses. Page numbers are scoped to each extract.
API_PAGE_TABLES = ("export_pages", "backfill_pages")

SCHEMAS = {
    **dict.fromkeys(API_PAGE_TABLES, "page_no bigint, attempt int, body string"),
    "ticket_feed": (
        "unique_key string, created_date timestamp, agency string, problem string, "
        "problem_detail string, borough string, latitude double, longitude double"
    ),
    "ticket_vectors": (
        "unique_key string, problem string, problem_detail string, embedding array<float>"
    ),
    "probe_phrases": "probe_id bigint, phrase string, embedding array<float>",
    "saved_centers": "cluster_id bigint, center array<double>",
    "label_map": "raw_label string, label string",
    "lexicon": "word string, is_stop boolean, lemma string",
    "served_model": "label string, intercept double, coefs array<double>",
    "served_idf": "bucket_no bigint, idf double",
    "districts": f"boro_cd string, polygons {POLYGONS_TYPE}",
}

# RFC 4180 CSV: a header row, doubled quotes as escapes, multiline quoted fields and no trimming.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SUFFIXES = (".parquet", ".csv", ".geojson")


def find_table_path(fs: HadoopFileSystem, data_dir: str, name: str) -> str:
    """Return a table's path in the data directory, trying each supported extension in order."""
    stem = f"{data_dir.rstrip('/')}/{name}"
    for suffix in _SUFFIXES:
        if fs.exists(stem + suffix):
            return stem + suffix
    raise FileNotFoundError(f"The table {name} is missing: there is no {stem}.parquet.")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table by extension. CSV without a schema is read as strings to keep leading zeros."""
    if path.endswith(".geojson"):
        return read_districts(spark, path)
    reader = spark.read.schema(schema) if schema else spark.read
    if path.endswith(".csv"):
        return reader.options(**CSV_DIALECT, enforceSchema=False).csv(path)
    return reader.parquet(path)
