"""Deterministic hash-based splitting, sampling and fingerprinting.

Results depend only on a row's values, so they are stable across row order, file layout and task
retries, which `rand()`, `sample` and `randomSplit` do not guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2


def assign_split(key: Column | str, test_fraction: float = TEST_FRACTION) -> Column:
    """Assign 'test' or 'train' from the key's MD5 hash, so other systems can reproduce the split."""
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 1000
    return F.when(bucket < round(1000 * test_fraction), "test").otherwise("train")


def uniform(*columns: Column | str, seed: int = SEED) -> Column:
    """Hash the columns to a uniformly distributed number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        2**52
    )


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns to 128 bits, enough to make collisions negligible over trillions of rows."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, "a") from ("a", null).
    inputs = [*columns, *(F.isnull(column) for column in columns)]
    return F.struct(
        F.xxhash64(F.lit(1), *inputs).alias("high"),
        F.xxhash64(F.lit(2), *inputs).alias("low"),
    )
