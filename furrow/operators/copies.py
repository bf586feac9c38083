"""Repartition and deduplicate rows while keeping per-task memory independent of table size."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.parallel import get_max_parallelism
from furrow.sources.files import estimate_stored_bytes

# About a million pixels.
STORED_BYTES_PER_TASK = 8 << 20


def repartition_with_partial_dedup(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Partially deduplicate `df` and repartition it by `key`, scaling the partition count with the input file size.

    Duplicates are dropped within each Arrow batch before the shuffle. This reduces heavily duplicated rows by up to a
    factor of the batch size and, unlike a partial aggregation, never holds all distinct rows of a file split in memory.
    """
    n_partitions = max(
        get_max_parallelism(df.sparkSession),
        math.ceil(estimate_stored_bytes(df) / STORED_BYTES_PER_TASK),
    )
    return df.mapInArrow(_deduplicate_batches, df.schema.toNullable()).repartition(
        n_partitions, *key
    )


def deduplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop duplicate rows. Each `key` value should have few distinct rows, since one task processes them all."""
    return repartition_with_partial_dedup(df, key).distinct()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
