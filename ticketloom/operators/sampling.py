"""Deterministic sampling that is independent of row order and file layout.

Sampling by row hash alone would keep or drop all exact duplicates together, so a large group of
duplicates would skew the sample. Duplicates are therefore counted first. The n copies of a row with
hash u in (0, 1) get the priorities u/n, (1 + u)/n, ..., (n - 1 + u)/n, and the rows with the lowest
priorities are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal, evaluate_once
from ticketloom.functions.hashing import SEED, fingerprint, uniform
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.small_tables import collect_bounded

MAX_STRATA = 1_000
HEAVY_SHARE = 2e-5

_BATCHES_PER_CHUNK = 200


def sample_fraction(
    rows: DataFrame, fraction: float, key: str, seed: int = SEED
) -> DataFrame:
    """Sample each row with equal probability, preserving the proportions of any grouping.

    Most rows are filtered by their hash, without a shuffle. Duplicates are counted only for `key`
    values that exceed HEAVY_SHARE of the table; other duplicates are kept or dropped together.
    """
    uniform_hash = uniform(fingerprint(*rows.columns), seed=seed)
    heavy_keys_df = F.broadcast(
        _find_heavy_hitters(rows.select(F.xxhash64(key).alias("_hash")))
    )
    if heavy_keys_df.isEmpty():
        return rows.filter(uniform_hash < fraction)
    join_condition = F.xxhash64(key) == F.col("_hash")
    grouped = rows.join(heavy_keys_df, join_condition, "semi").groupBy(rows.columns)
    sample_counts_df = grouped.agg(
        F.ceil(F.count("*") * fraction - uniform_hash).alias("_drawn")
    )
    return (
        rows.join(heavy_keys_df, join_condition, "anti")
        .filter(uniform_hash < fraction)
        .union(_explode_sampled_rows(sample_counts_df))
    )


def _find_heavy_hitters(hashes_df: DataFrame) -> DataFrame:
    """Return the `_hash` values that exceed HEAVY_SHARE of the rows (fewer than 1 / HEAVY_SHARE).

    A global heavy hitter must also exceed that share in at least one chunk, so only those
    candidates are counted.
    """
    min_share = HEAVY_SHARE

    def find_local_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := [
            batch["_hash"].to_numpy() for batch in islice(batches, _BATCHES_PER_CHUNK)
        ]:
            values, counts = np.unique(np.concatenate(chunk), return_counts=True)
            yield pa.record_batch({"_hash": values[counts > min_share * counts.sum()]})

    candidates_df = (
        hashes_df.mapInArrow(find_local_heavy_hitters, "_hash bigint")
        .distinct()
        .checkpoint()
    )
    counts_df = (
        join_lookup(hashes_df, candidates_df, ["_hash"], "semi")
        .groupBy("_hash")
        .count()
    )
    return (
        counts_df.filter(F.col("count") > max(1, min_share * hashes_df.count()))
        .drop("count")
        .checkpoint()
    )


def sample_exactly(
    rows: DataFrame,
    size: int | Callable[[int], int | Fraction],
    strata: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Draw a fixed-size sample. `size` is a row count or a function of the total row count.

    Each stratum gets a proportional quota, rounded to the nearest row. Rows with priorities well
    below the sampling fraction are accepted, those well above are rejected, and only the few in
    between are waitlisted and ranked (Meng, "Scalable Simple Random Sampling and Stratified
    Sampling", 2013).
    """
    stratum = F.xxhash64(fingerprint(*strata)).alias("stratum")
    stratum_sizes = dict(
        collect_bounded(rows.groupBy(stratum).count(), MAX_STRATA, "strata")
    )
    if not stratum_sizes:
        return rows
    total_rows = sum(stratum_sizes.values())
    fraction = min(
        1, Fraction(size(total_rows) if callable(size) else size) / total_rows
    )
    quotas = {key: round(count * fraction) for key, count in stratum_sizes.items()}

    def count_below_bound(sign: int) -> Column:
        """Count the copies below the lower (-1) or upper (+1) priority bound.

        The bounds are ten standard deviations from the sampling fraction, so the failure
        probability is below 1e-20.
        """
        thresholds = {}
        for key, quota in quotas.items():
            bound = quota + sign * (10 * math.sqrt(quota) + 50)
            thresholds[key] = min(1, max(0, bound / stratum_sizes[key]))
        return _copies_below(_lookup_by_stratum(thresholds))

    candidates_df = (
        _count_copies(rows, seed, stratum)
        .withColumns({"sure": count_below_bound(-1), "possible": count_below_bound(+1)})
        .filter(F.col("possible") > 0)
        .checkpoint()
    )
    accepted_counts = dict(candidates_df.groupBy("stratum").sum("sure").collect())
    remaining_quota = _lookup_by_stratum(
        {key: quota - accepted_counts[key] for key, quota in quotas.items()}
    )
    priority = (F.col("copy") + F.col("draw")) / F.col("copies")
    waitlist_window = Window.partitionBy("stratum").orderBy(priority, "_row")
    waitlist_accepted_df = (
        candidates_df.filter(F.col("possible") > F.col("sure"))
        .withColumn("copy", F.explode(F.sequence("sure", F.col("possible") - 1)))
        .withColumn("place", F.row_number().over(waitlist_window))
        .filter(F.col("place") <= remaining_quota)
        .select("_row", F.lit(1))
    )
    accepted_df = (
        candidates_df.filter(F.col("sure") > 0)
        .select("_row", "sure")
        .union(waitlist_accepted_df)
    )
    sample_counts_df = accepted_df.groupBy("_row").agg(F.sum("sure").alias("_drawn"))
    return _explode_sampled_rows(_join_sample_counts(rows, sample_counts_df, "inner"))


def _count_copies(rows: DataFrame, seed: int, *passthrough_cols: Column) -> DataFrame:
    grouped = rows.groupBy(fingerprint(*rows.columns).alias("_row"), *passthrough_cols)
    counts_df = grouped.agg(F.count("*").alias("copies"))
    return counts_df.withColumn("draw", uniform("_row", seed=seed))


def _lookup_by_stratum(values: Mapping[int, float]) -> Column:
    return complex_literal(values, "map<string,double>")[
        F.col("stratum").cast("string")
    ]


def _copies_below(threshold: Column) -> Column:
    return F.ceil(F.col("copies") * threshold - F.col("draw"))


def _join_sample_counts(
    rows: DataFrame, sample_counts_df: DataFrame, how: str
) -> DataFrame:
    keyed_df = rows.withColumn("_row", evaluate_once(fingerprint(*rows.columns)))
    return join_lookup(keyed_df, sample_counts_df.checkpoint(), ["_row"], how)


def _explode_sampled_rows(df: DataFrame) -> DataFrame:
    """Repeat each distinct row `_drawn` times."""
    sampled_df = df.filter(F.col("_drawn") > 0).drop("_row").distinct()
    return sampled_df.withColumn(
        "_drawn", F.explode(F.sequence(F.lit(1), "_drawn"))
    ).drop("_drawn")
