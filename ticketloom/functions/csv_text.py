"""Column expressions for parsing whole CSV documents stored in a string column.

`from_csv` parses a single record and tolerates malformed input, so records are first extracted and
validated with regular expressions. These use possessive quantifiers, so matching runs in linear
time and does not overflow the stack on long documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"[^"]*"'
_RECORD_PATTERN = rf'(?:[^"\n]+|{_QUOTED_PATTERN})*+\n'
_FIELD_PATTERN = rf'((?:[^",\n]+|{_QUOTED_PATTERN})*+)[,\n]'


def records(document: Column | str) -> Column:
    """Split a well-formed document into records, keeping the header and trailing newlines."""
    return F.regexp_extract_all(document, F.lit(_RECORD_PATTERN), 0)


def header(document: Column | str) -> Column:
    """Return the column names of a well-formed document."""
    return F.transform(fields(F.regexp_extract(document, _RECORD_PATTERN, 0)), unquote)


def fields(record: Column | str) -> Column:
    """Split a record into raw fields, keeping their quotes."""
    return F.regexp_extract_all(record, F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def skeleton(document: Column | str) -> Column:
    """Remove all field values, leaving only commas, newlines and any unclosed quote."""
    return F.regexp_replace(document, rf'{_QUOTED_PATTERN}|[^",\n]+', "")


def defect(document: Column, document_skeleton: Column) -> Column:
    """Return the reason a document is malformed, or null if it is well-formed."""
    record_shapes = F.array_distinct(
        F.regexp_extract_all(document_skeleton, F.lit(",*+\n"), 0)
    )
    return (
        F.when(document.isNull(), "no body")
        .when(~document.endswith("\n"), "breaks off")
        .when(document_skeleton.contains('"'), "open quote")
        .when(F.size(record_shapes) > 1, "wrong field count")
    )
