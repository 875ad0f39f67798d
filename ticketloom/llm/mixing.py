"""Mix sources to target weights with entropy balancing, using only DataFrame operations.

Among all sampling rates that meet each source's token target, entropy balancing picks those that
minimise the KL divergence from sampling every document once. The rates have the form
min(max_copies, exp(tilt * size)), with one tilt per source, and the tilts minimise a convex dual.
Its gradient is each source's token surplus and its Hessian is diagonal, so a Newton step is a
single aggregation over the size histogram. Long documents are affected most: they are the first
to be dropped when a source is downsampled and the first to be repeated when it is upsampled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import total
from ticketloom.llm.spread import with_running_totals
from ticketloom.llm.storage import materialize
from ticketloom.llm.text import identity, word_count
from ticketloom.operators.joins import broadcast_if_small, fits_broadcast, join_lookup
from ticketloom.session import configure_session

MAX_NEWTON_STEPS = 200

# A source has converged once it is within this fraction of its target, or within half a token.
TOLERANCE = 1e-6

_SOURCES_PER_TASK = 100_000

# Rates are rounded in fixed-point arithmetic so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 2**20


def assign_cyclic_weights(
    documents: DataFrame, pattern: list[float], source: str = "source"
) -> DataFrame:
    """Assign each source a `weight` by cycling through `pattern` in name order, nulls last."""
    sources = documents.select(F.col(source).alias("name")).distinct()
    ranked = with_running_totals(
        sources, [F.asc_nulls_last("name")], {"rank": F.lit(1)}
    )
    weight = F.get(
        F.lit(list(map(float, pattern))), (F.col("rank") % len(pattern)).cast("int")
    )
    return ranked.select(F.col("name").alias(source), weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    source: str = "source",
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A budget of `share` times the corpus size is split across sources by `weight`. Each target is
    capped at `max_copies` times the source's size, and the excess is redistributed by weight. Each
    source meets its target to within half its largest document. `size` defaults to the word count.

    Returns one row per input row, with `doc_id`, `identity`, `size`, `source_size`, `target`,
    `rate` and `copies`. Null is treated as a regular source. Sources without a positive weight are
    excluded; in all others, documents of size 0 or null are kept once. Duplicate rows get the same
    number of copies. The plan is deterministic for a given input and seed.
    """
    if max_copies < 1 or share < 0:
        raise ValueError(
            "A mix needs max_copies of 1 or more, and a share that is not negative."
        )
    configure_session(documents.sparkSession)
    # Wrap the join key in a struct to make the joins null-safe.
    source_key = F.struct(F.col(source).alias("name")).alias("source")
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    doc_sizes = documents.select(
        _identity_with_source(source).alias("identity"), source_key, size.alias("size")
    )
    unique_docs = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    histogram = materialize(
        unique_docs.groupBy("source", "size").agg(F.sum("rows").alias("rows"))
    )

    source_sizes = histogram.groupBy("source").agg(
        F.sum(F.col("rows") * F.col("size")).alias("source_size")
    )
    source_weights = weights.groupBy(source_key).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0))
    weighted_sources = source_sizes.join(source_weights, "source", "left").withColumn(
        "weight", weight
    )
    tilts = _solve_tilts(
        histogram,
        _with_targets(materialize(weighted_sources), share, max_copies),
        max_copies,
    )

    doc_rates = join_lookup(unique_docs, tilts, ["source"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    doc_rates = doc_rates.select(*unique_docs.columns, "source_size", "target", "rate")
    plan = _with_copies(doc_rates, seed).select(
        "*", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return plan.select(
        "identity.doc_id", "identity", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(
    documents: DataFrame, plan: DataFrame, source: str = "source"
) -> DataFrame:
    """Emit each document as many times as `plan_mix` specified, with its columns unchanged."""
    copies = materialize(
        plan.filter("copies > 0").select("identity", "copies").distinct()
    )
    keyed_docs = documents.select(
        _identity_with_source(source).alias("identity"), F.struct("*").alias("row")
    )
    sampled_docs = keyed_docs.join(broadcast_if_small(copies), "identity")
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _identity_with_source(source: str) -> Column:
    return identity().withField("source", F.xxhash64(source))


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return total(value.cast("decimal(38, 12)")).cast("double")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's token `target`, redistributing capped sources' excess by water-filling."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        remaining_tokens, uncapped_weight = sources.agg(
            total("source_size") * share - total(F.when(is_capped, cap)),
            _exact_sum(F.when(~is_capped, weight)),
        ).first()
        if (
            uncapped_weight == 0
            or remaining_tokens / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = remaining_tokens / uncapped_weight


def _sampling_rate(max_copies: int) -> Column:
    return (
        F.when(F.col("size") == 0, (F.col("weight") > 0).cast("double"))
        .when(F.col("target") == 0, 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(
            F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))
        )
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt` using bracketed Newton steps with a bisection fallback."""
    tilt = F.col("tilt")
    target = F.col("target")
    tokens = F.col("tokens")
    # Nonzero sizes are at least 1, so the solution lies between 0 and the log of the mean rate.
    log_mean_rate = F.log(F.try_divide("target", "source_size"))
    state = sources.withColumns(
        {
            "tilt": F.lit(0.0),
            "low": F.least(log_mean_rate, F.lit(0.0)),
            "high": F.greatest(log_mean_rate, F.lit(0.0)),
        }
    )
    state_columns = state.columns
    can_broadcast = fits_broadcast(state)
    num_partitions = math.ceil((sources.count() + 1) / _SOURCES_PER_TASK)

    rate = _sampling_rate(max_copies)
    expected_tokens = F.col("rows") * F.col("size") * rate
    is_balanced = F.abs(tokens - target) <= F.greatest(target * TOLERANCE, F.lit(0.5))
    low = F.when(tokens < target, tilt).otherwise(F.col("low"))
    high = F.when(tokens > target, tilt).otherwise(F.col("high"))
    # Take the Newton step on the log of the constraint, which is nearly linear in the tilt.
    newton_tilt = tilt + F.log(F.try_divide(target, tokens)) * F.try_divide(
        tokens, "curvature"
    )
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    updates = {
        "tilt": F.when(is_balanced, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
        "balanced": is_balanced,
    }
    for _ in range(MAX_NEWTON_STEPS):
        # A source of n tokens has fewer than sqrt(2n) distinct sizes, so this join has no hot keys.
        bins = histogram.join(F.broadcast(state) if can_broadcast else state, "source")
        derivatives = bins.groupBy(state_columns).agg(
            _exact_sum(expected_tokens).alias("tokens"),
            _exact_sum(
                F.when(rate < max_copies, expected_tokens * F.col("size"))
            ).alias("curvature"),
        )
        state = derivatives.withColumns(updates).select(*state_columns, "balanced")
        state = state.coalesce(num_partitions).checkpoint()
        if state.filter("NOT balanced").isEmpty():
            return state
    raise RuntimeError(f"The sources are not balanced after {MAX_NEWTON_STEPS} steps.")


def _with_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Convert rates to integer `copies` using systematic rounding.

    A rate rounds up when the running sum of fractional parts crosses a half-integer. Rows are
    ordered by descending size, so adjacent rounding errors also cancel in the token count.
    """
    scaled_rate = F.round(F.col("rate") * _FIXED_POINT_SCALE).cast("long")
    sort_keys = [
        -F.col("size") * F.col("rows"),
        F.xxhash64("identity", F.lit(seed)),
        "identity",
    ]
    running_totals = with_running_totals(
        doc_rates,
        sort_keys,
        {"fractions": scaled_rate % _FIXED_POINT_SCALE},
        within="source",
    )
    carry = (F.col("fractions") + _FIXED_POINT_SCALE // 2) % _FIXED_POINT_SCALE
    return running_totals.withColumn(
        "copies", F.floor((carry + scaled_rate) / _FIXED_POINT_SCALE).cast("int")
    )
