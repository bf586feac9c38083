"""Deterministic pseudo-random numbers.

Each value is a hash of the row key. Unlike `rand()`, it does not depend on partitioning, row order or task
retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from furrow.settings import TRAIN_SHARE

_MANTISSA_BITS = 53


def uniform(key_cols: Sequence[str], salt: str, seed: int = 0) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different salts produce independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )


def assign_split(random_value: Column, train_fraction: float = TRAIN_SHARE) -> Column:
    """Return 'train' where `random_value` is below `train_fraction`, otherwise 'test'."""
    return when(random_value < train_fraction, "train").otherwise("test")
