"""The latest tickets and the agreement between their predicted categories and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.ranking import top_rows

PULSE_SIZE = 25

_TIE_BREAKERS = ("unique_key", "problem_detail", "problem", "borough")
PULSE_COLUMNS = ("created_date", *_TIE_BREAKERS)


def get_latest_tickets(tickets: DataFrame, limit: int = PULSE_SIZE) -> DataFrame:
    """Return the latest tickets by creation time, not ingestion time, with their `rank`."""
    dated_tickets = tickets.select(*PULSE_COLUMNS).filter(
        F.col("created_date").isNotNull()
    )
    return top_rows(
        dated_tickets,
        [F.desc("created_date"), *map(F.asc_nulls_last, _TIE_BREAKERS)],
        limit,
    )


def agreeing() -> Column:
    """Return an aggregate counting rows whose `predicted_category` equals their canonical `label`."""
    return F.count_if(F.col("label") == F.col("predicted_category"))
