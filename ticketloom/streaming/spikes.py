"""Incremental term spike detection over stored history and incoming tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.small_tables import empty_table
from ticketloom.operators.spikes import (
    MICROS_PER_DAY,
    SpikeRule,
    rank_spikes_from_history,
    aggregate_term_history,
    explode_terms,
    get_time_span,
)
from ticketloom.sources.workspace import Output

# Compaction costs at least as much as rewriting this many uncompacted rows, summed over batches.
MIN_ROWS_TO_SETTLE = 100_000

_HISTORY = "history"


class TermSpikesView:
    """An incremental view that updates `spikes` per micro-batch without a full recompute.

    Each version stores per-term running sums in `terms`. A batch adds its own term occurrences,
    which needs previous counts only for the affected periods, and subtracts expired occurrences
    from the recent counts, which needs only the days the window start moves across.

    The two counts are therefore stored in separate rows: per-period totals (`uses`) have no
    timestamp, while in-window counts (`recent`) have a `day` and a timestamp `at` and expire once
    they leave the window.

    Counts span at most three tables: the history and the compacted feed segment, both partitioned
    by period and day, and the uncompacted feed rows in the version's own `fresh` table. `fresh` is
    compacted once the cumulative cost of rewriting it per version reaches the cost of compaction.
    """

    TABLE = "spikes"

    def __init__(self, history: DataFrame, rule: SpikeRule, log_name: str):
        self._history = history
        self._rule = rule
        self._log_name = log_name
        self._opened: dict[str, tuple[Output, DataFrame]] = {}

    def begin(self, output: Output) -> None:
        """Initialize the view from the historical tickets."""
        time_span = get_time_span(self._history)
        since = time_span and time_span[1] - self._rule.window
        output.facts.update(
            since=since, entries=[_HISTORY], settled_rows=0, carried_rows=0
        )
        counts = self._counted(self._history, since)
        history_counts = self._settle(_HISTORY, counts, output)
        output.write_table("fresh", empty_table(counts.sparkSession, counts.schema))
        period_counts = _sum_by_keys(history_counts, "term", "period")
        self._publish(aggregate_term_history(period_counts), output)

    def advance(self, previous: Output, batch: DataFrame, output: Output) -> None:
        """Apply a micro-batch with `tokens`, sliding the window if the max event time advances."""
        segments = previous.facts["entries"]
        old_start = previous.facts["since"]
        for stale_segment in set(self._opened) - set(segments):
            output.workspace.discard(self._opened.pop(stale_segment)[0])
        event_times = batch.select(F.unix_micros("created_date").alias("at"))
        start_expr = F.greatest(F.max("at") - self._rule.window, F.lit(old_start))
        new_start, periods = event_times.agg(
            start_expr, F.collect_set(self._rule.period())
        ).first()
        sizes = {
            name: previous.facts.get(name, 0)
            for name in ("settled_rows", "carried_rows")
        }
        output.facts.update(since=new_start, entries=segments, **sizes)

        new_counts = output.write_table("arrived", self._counted(batch, new_start))
        old_counts = uncompacted = _split_recent_counts(previous.table("fresh"))
        for name in segments:
            old_counts = old_counts.unionByName(self._entry(name, output))
        terms = previous.table("terms").unionByName(
            _changes(old_counts, new_counts, periods, old_start, new_start)
        )
        self._publish(_sum_by_keys(terms, "term"), output)
        self._keep(uncompacted.unionByName(new_counts), output)

    def _counted(self, tickets: DataFrame, since: int | None) -> DataFrame:
        at = F.when(F.col("at") >= since, F.col("at")).alias("at")
        terms = explode_terms(tickets).select(
            "term", self._rule.period(), at, F.lit(1).alias("uses")
        )
        return _sum_by_keys(_split_recent_counts(terms), "term", "period", "day", "at")

    def _keep(self, counts: DataFrame, output: Output) -> None:
        metadata = output.facts
        metadata["carried_rows"] += counts.count()
        if metadata["carried_rows"] >= max(
            MIN_ROWS_TO_SETTLE, metadata["settled_rows"]
        ):
            for name in metadata["entries"][1:]:
                counts = counts.unionByName(self._entry(name, output))
            totals = _sum_by_keys(
                counts.filter(F.col("day").isNull()), "term", "period", "day", "at"
            )
            compacted = totals.unionByName(
                counts.filter(F.col("at") >= metadata["since"])
            )
            name = f"through-{metadata['batch']}"
            row_count = self._settle(name, compacted, output).count()
            metadata.update(
                entries=[_HISTORY, name], settled_rows=row_count, carried_rows=0
            )
            counts = empty_table(counts.sparkSession, counts.schema)
        output.write_table("fresh", counts)

    def _settle(self, name: str, counts: DataFrame, output: Output) -> DataFrame:
        """Write counts partitioned by period and day, rebalancing to avoid small files."""
        rebalanced = counts.hint("rebalance", "period", "day")
        segment = output.workspace.publish(
            f"{self._log_name}/{name}",
            output.stamp,
            lambda segment: segment.write_table(
                "uses", rebalanced, split_by=["period", "day"]
            ),
        )
        self._opened[name] = segment, segment.table("uses")
        return self._entry(name, output)

    def _entry(self, name: str, output: Output) -> DataFrame:
        if name not in self._opened:
            segment = output.workspace.latest(f"{self._log_name}/{name}")
            if segment is None:
                raise RuntimeError(f"{self._log_name} has lost its entry {name}.")
            self._opened[name] = segment, segment.table("uses")
        return _split_recent_counts(self._opened[name][1])

    def _publish(self, terms: DataFrame, output: Output) -> None:
        term_stats = output.write_table("terms", terms)
        output.write_table(self.TABLE, rank_spikes_from_history(term_stats, self._rule))


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(*sums)


def _split_recent_counts(counts: DataFrame) -> DataFrame:
    """Split each timestamped row into a `uses` row and a `recent` row, unless already split.

    A restarted query may read tables that were written without this split.
    """
    if "recent" in counts.columns:
        return counts
    has_timestamp = F.col("at").isNotNull()
    term_count = F.col("uses")
    timestamps = F.when(has_timestamp, F.array("at", F.lit(None)))
    return counts.withColumn("at", F.explode_outer(timestamps)).select(
        "term",
        "period",
        F.expr(f"`at` div {MICROS_PER_DAY}").alias("day"),
        "at",
        F.when(has_timestamp, 0).otherwise(term_count).alias("uses"),
        F.when(has_timestamp, term_count).otherwise(0).alias("recent"),
    )


def _changes(
    earlier: DataFrame,
    arrived: DataFrame,
    periods: list[int],
    was: int | None,
    now: int | None,
) -> DataFrame:
    """Compute the deltas to add to the `aggregate_term_history` statistics.

    The deltas cover new occurrences in `periods` and the window start moving from `was` to `now`.
    """
    at = F.col("at")
    day = F.col("day")
    zero = F.lit(0)
    day_range = [F.expr(f"{start or 0} div {MICROS_PER_DAY}") for start in (was, now)]
    expired = earlier.filter(
        F.lit(was != now) & day.between(*day_range) & (at >= was) & (at < now)
    )
    combined_df = (
        earlier.filter(day.isNull() & F.col("period").isin(periods))
        .select("term", "period", "uses", zero, zero)
        .union(arrived.select("term", "period", zero, "uses", "recent"))
        .union(expired.select("term", "period", zero, zero, -F.col("recent")))
        .toDF("term", "period", "before", "added", "recent")
    )
    old_count, added_count = (
        F.sum(name).cast("decimal(18,0)") for name in ("before", "added")
    )
    deltas = combined_df.groupBy("term", "period").agg(
        F.sum("recent").alias("recent_count"),
        ((old_count == 0) & (added_count > 0)).cast("long").alias("n"),
        added_count.alias("sum"),
        (added_count * (old_count + old_count + added_count)).alias("squares"),
    )
    return deltas.drop("period")
