"""In-memory size estimation for deciding whether a table can be broadcast.

File size is not a reliable proxy: millions of neighbouring cells compress to a few kilobytes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Threshold multiplier for broadcasts that avoid shuffling the entire archive.
ARCHIVE_BROADCAST_MULTIPLIER = 16
HASHED_BYTES_PER_TASK = 64 << 20

_FIELD_BYTES = 8
# Hard cap on broadcast size, regardless of configuration.
_MAX_BROADCAST_BYTES = 256 << 20


def get_broadcast_limit(spark: SparkSession, allowance: int = 1) -> int:
    """Return `allowance` times the session's broadcast threshold in bytes, up to the cap. Negative if disabled."""
    return min(
        allowance * spark._jconf.autoBroadcastJoinThreshold(), _MAX_BROADCAST_BYTES
    )


def fits_broadcast(df: DataFrame, allowance: int = 1) -> bool:
    """Check whether `df` is within `get_broadcast_limit`. This scans `df`, so it should be stored or staged."""
    limit = get_broadcast_limit(df.sparkSession, allowance)
    return limit >= 0 and df.select(estimate_memory_bytes(df)).first()[0] <= limit


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough, otherwise a sort-merge join hint."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def with_shuffle_hash_hint(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Mark `df` as the build side of a shuffle hash join on `key`. It must have few rows per key.

    The hash table cannot spill, so `df` is repartitioned if it needs more than the session's shuffle partition count.
    """
    n_partitions = math.ceil(
        df.select(estimate_memory_bytes(df)).first()[0] / HASHED_BYTES_PER_TASK
    )
    if n_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(n_partitions, *key)
    return df.hint("shuffle_hash")


def estimate_memory_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of `df` in bytes."""
    return coalesce(
        F.sum(_estimate_value_bytes(struct(*df.columns), df.schema)), lit(0)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        n_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        n_bytes = _estimate_array_bytes(value, data_type.elementType)
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_array_bytes(map_keys(value), data_type.keyType)
        n_bytes = key_bytes + _estimate_array_bytes(
            map_values(value), data_type.valueType
        )
    elif isinstance(data_type, StringType | BinaryType):
        n_bytes = octet_length(value)
    else:
        return lit(_FIELD_BYTES)
    return coalesce(n_bytes.cast("bigint"), lit(0)) + _FIELD_BYTES


def _estimate_array_bytes(array: Column, element_type: DataType) -> Column:
    return aggregate(
        array,
        lit(0).cast("bigint"),
        lambda acc, x: acc + _estimate_value_bytes(x, element_type),
    )
