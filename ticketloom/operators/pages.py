"""Validation of downloaded CSV pages and parsing of their ticket records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions import csv_text
from ticketloom.functions.expressions import evaluate_once, total
from ticketloom.sources.tickets import TICKET_COLUMNS, get_column_aliases

# Strings that represent a missing value in the export.
MISSING_VALUES = ("", "N/A")

# Uniquely identifies a download, even if it is later overwritten by another.
DOWNLOAD_KEY_COLUMNS = ("page_no", "attempt", "checksum")


def with_checksum(downloads: DataFrame) -> DataFrame:
    """Add the `checksum` of each body."""
    return downloads.withColumn("checksum", F.xxhash64("body"))


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Return each download's key, `defect` (null if valid), `records` and `bytes`, without its body."""
    with_skeleton = with_checksum(downloads).withColumn(
        "skeleton", evaluate_once(csv_text.skeleton("body"))
    )
    return with_skeleton.select(
        *DOWNLOAD_KEY_COLUMNS,
        csv_text.defect(F.col("body"), F.col("skeleton")).alias("defect"),
        (F.regexp_count("skeleton", F.lit("\n")) - 1).alias("records"),
        F.octet_length("body").alias("bytes"),
    )


def summarize_attempt_outcomes(downloads: DataFrame) -> DataFrame:
    """Count `downloads` and sum their `bytes` by `attempt` and `outcome`.

    The outcome is the defect for an invalid download, "first sound" for a page's first valid
    download, or "sound again" for a later valid one.
    """
    valid_attempt = F.when(F.col("defect").isNull(), F.col("attempt"))
    is_first_valid = F.col("attempt") == F.min(valid_attempt).over(
        Window.partitionBy("page_no")
    )
    outcome = F.coalesce(
        "defect", F.when(is_first_valid, "first sound").otherwise("sound again")
    )
    return (
        validate_downloads(downloads)
        .withColumn("outcome", outcome)
        .groupBy("attempt", "outcome")
        .agg(F.count("*").alias("downloads"), total("bytes").alias("bytes"))
    )


def audit_pages(downloads: DataFrame) -> DataFrame:
    """Return one row per page with its latest valid download, if any, and its last attempt's result.

    Bodies are validated before the shuffle, so only the validation results are shuffled.
    """
    valid_download = F.when(
        F.col("defect").isNull(), F.struct("attempt", "checksum", "records", "bytes")
    )
    pages = (
        validate_downloads(downloads)
        .groupBy("page_no")
        .agg(
            F.max(valid_download).alias("chosen"),
            F.max("attempt").alias("last_attempt"),
            F.max_by("defect", "attempt").alias("last_defect"),
        )
    )
    return pages.select("page_no", "chosen.*", "last_attempt", "last_defect")


def parse_page_records(downloads: DataFrame) -> DataFrame:
    """Parse valid downloads into string-typed ticket rows with their download key and `record_no`."""
    pages = with_checksum(downloads).withColumn(
        "header", evaluate_once(csv_text.header("body"))
    )
    pages = pages.withColumn(
        "positions", evaluate_once(F.array(*map(_header_position, TICKET_COLUMNS)))
    )
    lines = pages.select(
        *DOWNLOAD_KEY_COLUMNS,
        "positions",
        F.posexplode(csv_text.records("body")).alias("record_no", "line"),
    )
    records = lines.filter(F.col("record_no") > 0)
    records = records.withColumn("fields", evaluate_once(csv_text.fields("line")))
    records = records.withColumn(
        "values", evaluate_once(F.transform("positions", _parse_field))
    )
    values = [
        F.col("values")[index].alias(name) for index, name in enumerate(TICKET_COLUMNS)
    ]
    return records.select(*DOWNLOAD_KEY_COLUMNS, "record_no", *values)


def _header_position(column: str) -> Column:
    """Return the 1-based position of a ticket column in the header, or null if it is missing."""
    positions = [
        F.nullif(F.array_position("header", name), F.lit(0))
        for name in get_column_aliases(column)
    ]
    return F.coalesce(*positions).cast("int")


def _parse_field(position: Column) -> Column:
    field = F.try_element_at("fields", position)
    is_missing = field.isin(
        *MISSING_VALUES, *(f'"{value}"' for value in MISSING_VALUES)
    )
    return F.when(~is_missing, csv_text.unquote(field))
