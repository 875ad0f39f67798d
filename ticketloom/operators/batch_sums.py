"""Tree aggregation of a NumPy statistic over a DataFrame, used in each step of iterative fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of partial sums merged by one task.
FAN_IN = 64

# Rows per slice, chosen so that matrices fit in the CPU cache.
SLICE_ROWS = 1_024

_PARTIAL_SUM_SCHEMA = "part int, sum binary"


def sum_over_batches(
    df: DataFrame,
    num_partitions: int,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    fan_in: int = FAN_IN,
) -> np.ndarray | None:
    """Return the flattened sum of `batch_fn` over all batches, or None if `df` is empty.

    Each of the `num_partitions` input partitions produces one partial sum. Executors tree-reduce
    these in a deterministic order, so only the total is collected, whatever the partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(SLICE_ROWS)
        )
        return _added(map(batch_fn, slices))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _added(
            np.frombuffer(buf) for batch in batches for buf in batch["sum"].to_pylist()
        )

    sums = df.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / fan_in)
        shuffled = sums.repartitionById(
            num_partitions, F.col("part")
        ).sortWithinPartitions("part")
        sums = shuffled.mapInArrow(merge_partial_sums, _PARTIAL_SUM_SCHEMA)
    collected = [np.frombuffer(row.sum) for row in sums.collect()]
    return np.sum(collected, axis=0) if collected else None


def _added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(arrays, None)
    if first is not None:
        total = sum(arrays, first).astype(np.float64).tobytes()
        yield pa.record_batch(
            {"part": np.int32([TaskContext.get().partitionId()]), "sum": [total]}
        )
