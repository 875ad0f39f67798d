"""Streaming metrics for monitoring the deployed model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.pulse import (
    PULSE_COLUMNS,
    PULSE_SIZE,
    agreeing,
    get_latest_tickets,
)
from ticketloom.operators.small_tables import empty_table
from ticketloom.sources.feed import get_feed_schema
from ticketloom.sources.workspace import Output

NO_DISTRICT = "none"


def daily_agreement(predictions: DataFrame) -> DataFrame:
    """Aggregate ticket count, label agreement and mean confidence by day and predicted category.

    No watermark is set: late tickets always count toward their creation date, and each day adds
    only one state row per category.
    """
    dated_df = predictions.filter(F.col("created_date").isNotNull())
    return dated_df.groupBy(
        F.to_date("created_date").alias("day"), "predicted_category"
    ).agg(
        F.count("*").alias("tickets"),
        agreeing().alias("agreeing"),
        F.avg("confidence").alias("mean_confidence"),
    )


def district_volume(predictions: DataFrame) -> DataFrame:
    """Aggregate ticket count and latest creation time by district and predicted category."""
    district = F.coalesce("district", F.lit(NO_DISTRICT)).alias("district")
    return predictions.groupBy(district, "predicted_category").agg(
        F.count("*").alias("tickets"), F.max("created_date").alias("latest_created")
    )


class RecentTicketsView:
    """An incremental view of the latest tickets (`newest`) and their one-row summary (`pulse`).

    `classify` adds `label` and `predicted_category`; it is applied only to the latest tickets.
    """

    TABLE = "pulse"

    def __init__(
        self, classify: Callable[[DataFrame], DataFrame], size: int = PULSE_SIZE
    ):
        self._classify, self._size = classify, size

    def begin(self, output: Output) -> None:
        """Initialize the view with no tickets."""
        self._publish(empty_table(output.workspace.spark, get_feed_schema()), 0, output)

    def advance(self, previous: Output, batch: DataFrame, output: Output) -> None:
        """Union the micro-batch with the previous version's tickets and keep the latest."""
        previous_df = previous.table("newest").select(*PULSE_COLUMNS)
        candidates = previous_df.union(batch.select(*PULSE_COLUMNS))
        self._publish(candidates, previous.facts["rows_seen"] + batch.count(), output)

    def _publish(self, candidates: DataFrame, rows_seen: int, output: Output) -> None:
        output.facts["rows_seen"] = rows_seen
        predictions = self._classify(get_latest_tickets(candidates, self._size))
        latest_df = output.write_table("newest", predictions)
        summary_df = latest_df.agg(
            F.lit(rows_seen).cast("long").alias("rows_seen"),
            F.count("*").alias("newest_rows"),
            agreeing().alias("agreeing"),
            F.try_divide(agreeing(), F.count("*")).alias("agreement"),
            F.min("created_date").alias("oldest_shown"),
            F.max("created_date").alias("most_recent"),
        )
        output.write_table(self.TABLE, summary_df)
