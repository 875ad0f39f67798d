"""Define the canonical ticket schema and normalize raw extracts to it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.parsing import parse_decimal, parse_time

# Canonical ticket columns and their data types, in output order.
TICKET_COLUMNS = {
    "unique_key": "string",
    "created_date": "timestamp",
    "closed_date": "timestamp",
    "agency": "string",
    "problem": "string",
    "problem_detail": "string",
    "location_type": "string",
    "incident_zip": "string",
    "borough": "string",
    "latitude": "double",
    "longitude": "double",
    "status": "string",
    "resolution_description": "string",
}

# Maps canonical column names to their names in the legacy source.
LEGACY_COLUMN_NAMES = {"problem": "complaint_type", "problem_detail": "descriptor"}

_PARSERS = {"timestamp": parse_time, "double": parse_decimal}


def get_column_aliases(column: str) -> list[str]:
    """Return the accepted source names for a ticket column, canonical name first."""
    return (
        [column, LEGACY_COLUMN_NAMES[column]]
        if column in LEGACY_COLUMN_NAMES
        else [column]
    )


def normalize(raw: DataFrame, *carried: str) -> DataFrame:
    """Conform a current or legacy extract to the canonical schema.

    Missing columns become typed nulls, and extra columns are dropped unless listed in `carried`.
    Unparseable timestamps and coordinates become null and the row is kept. This is idempotent.
    """
    source_types = dict(raw.dtypes)

    def cast_column(column: str, target_type: str) -> Column:
        source = next(
            (name for name in get_column_aliases(column) if name in source_types), None
        )
        if source is None:
            return F.lit(None).cast(target_type)
        if source_types[source] == "string" and target_type in _PARSERS:
            return _PARSERS[target_type](source)
        return F.col(source).cast(target_type)

    columns = [
        cast_column(name, dtype).alias(name) for name, dtype in TICKET_COLUMNS.items()
    ]
    return raw.select(*columns, *carried)


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Normalize and union the sources without deduplicating, and add a `year` column."""
    tickets = reduce(DataFrame.unionByName, map(normalize, sources))
    return tickets.withColumn("year", F.year("created_date"))
