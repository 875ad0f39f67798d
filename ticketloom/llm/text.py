"""Column expressions for documents and their texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.spread import select_one_per_identity


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text, splitting on ASCII whitespace."""
    return F.size(F.array_remove(F.split(null_to_empty(text), r"\s+"), "")).cast("long")


def holdout_fold(num_folds: int = 5) -> Column:
    """Assign a zero-based holdout fold from the CRC32 of `doc_id`, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def identity() -> Column:
    """Return a composite key of id and text hash, since ids can be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text")
    )


def filter_kept_documents(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one document for each `identity` marked `kept` in `dedup_results`."""
    return select_one_per_identity(
        documents, identity(), dedup_results.filter("kept").groupBy("identity").count()
    )
