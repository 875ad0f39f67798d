"""Durations and calendar features of tickets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_YEAR = 365 * HOURS_PER_DAY

# Exclusive upper bounds of the speed buckets, and the minimum predicted duration, in hours.
FAST_HOURS = 24
TYPICAL_HOURS = 96
MIN_PREDICTED_HOURS = 0.01

# A very long text can make a linear prediction large enough for exp, or its square, to overflow.
_MAX_LOG_HOURS = 300.0


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from start to end, after truncating both to whole seconds."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 3600.0


def creation_time_features(created_at: Column | str) -> dict[str, Column]:
    """Extract the hour (0 to 23) and day of week (1 is Sunday) from a ticket's creation time."""
    return {"hour_of_day": F.hour(created_at), "day_of_week": F.dayofweek(created_at)}


def hours_from_log(log_hours: Column) -> Column:
    """Convert a prediction of ln(1 + hours) back to hours, clamped to a positive, finite range."""
    hours = F.expm1(F.least(log_hours, F.lit(_MAX_LOG_HOURS)))
    return F.greatest(hours, F.lit(MIN_PREDICTED_HOURS))


def speed_bucket(hours: Column) -> Column:
    """Bucket a duration as 'fast', 'typical' or 'slow'. Null input returns null."""
    return (
        F.when(hours < FAST_HOURS, "fast")
        .when(hours < TYPICAL_HOURS, "typical")
        .when(hours.isNotNull(), "slow")
    )
