"""Helpers for building expressions that are cheap to plan and evaluate."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a possibly nested list or dict of any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(column: Column) -> Column:
    """Ensure an expensive column is evaluated once per row. Use in `select` or `withColumn`.

    Catalyst inlines a column's expression into every filter it pushes down. A filter on a
    generator's output cannot be pushed below it, so a single-row explode prevents the inlining.
    """
    return F.explode(F.array(column))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))
