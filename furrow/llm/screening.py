"""Count how many of each text's keys, such as its shingles, also occur in other texts.

Most keys in a corpus are unique to one text, which rules out most texts as near-duplicates. However, a corpus has about
as many keys as words, too many for one row each, so tasks pack them into blocks, one per bucket of the key space. Keys
are deduplicated within each block, so frequent keys do not cause bucket skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm.batches import (
    pack_binary_array,
    counts_to_offsets,
    unpack_binary_array,
    iter_chunk_slices,
    run_start_mask,
)
from furrow.parallel import get_max_parallelism

# Maps texts to their keys (uniformly distributed 64-bit values) and the per-text offsets into those keys.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Approximate number of keys a task holds in memory at once, on either side of the shuffle.
KEYS_IN_MEMORY = 1_500_000

# Placeholder owner for a key that is known to be shared and has already been counted.
_COUNTED_SENTINEL = 0
_BLOCK_SCHEMA = "bucket bigint, keys binary, owners binary, tally binary"


def count_shared_keys(texts: DataFrame, key_fn: KeyFunction, n_keys: int) -> DataFrame:
    """For each `owner` (a hash of `text`), return `n_shared`, an upper bound on the keys it shares with other texts.

    Owners with no shared keys are usually omitted. Truncated-key collisions and duplicate texts can cause overcounting,
    but undercounting is impossible. `n_keys` is the approximate total number of keys across all distinct texts.
    """
    n_buckets = max(
        get_max_parallelism(texts.sparkSession), math.ceil(n_keys / KEYS_IN_MEMORY)
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _preaggregate_keys(keys, owners, n_buckets)
            for keys, owners in _iter_key_owner_batches(batches, key_fn)
        )

    def compute_partial_counts(blocks: pa.Table) -> pa.Table:
        return _count_shared_in_bucket(blocks, n_buckets)

    blocks = texts.select("owner", "text").mapInArrow(build_blocks, _BLOCK_SCHEMA)
    partial_counts = blocks.groupBy("bucket").applyInArrow(
        compute_partial_counts, "bucket bigint, tally binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_owner_counts, "owner bigint, n_shared bigint"
    )


def _iter_key_owner_batches(
    batches: Iterator[pa.RecordBatch], key_fn: KeyFunction
) -> Iterator[np.ndarray]:
    """Yield two-row arrays (keys, owners) of about `KEYS_IN_MEMORY` columns each."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            keys, offsets = key_fn(batch["text"][chunk])
            buffer.append(
                np.stack(
                    [
                        keys,
                        np.repeat(batch["owner"][chunk].to_numpy(), np.diff(offsets)),
                    ]
                )
            )
            n_buffered += len(keys)
            if n_buffered >= KEYS_IN_MEMORY:
                full_batch = np.hstack(buffer)
                buffer = []
                n_buffered = 0
                yield full_batch
    if n_buffered:
        yield np.hstack(buffer)


def _flag_shared_keys(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose key has multiple owners, and one representative entry per key."""
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    group_ids = np.cumsum(is_group_start, dtype=np.int32)
    has_multiple_owners = np.zeros(len(keys) + 1, bool)
    has_multiple_owners[group_ids[run_start_mask(owners[order]) & ~is_group_start]] = (
        True
    )
    is_shared, is_representative = np.empty((2, len(keys)), bool)
    is_shared[order], is_representative[order] = (
        has_multiple_owners[group_ids],
        is_group_start,
    )
    return is_shared, is_representative


def _count_by_owner(owners: np.ndarray) -> np.ndarray:
    """Return one (owner, count) row per owner, excluding the sentinel."""
    return np.column_stack(
        np.unique(owners[owners != _COUNTED_SENTINEL], return_counts=True)
    )


def _bucket_hashes(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their high 32 bits. Return the non-empty buckets, the sort order and the bucket offsets."""
    buckets = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    counts = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(counts)
    # A stable sort keeps each owner's entries adjacent, which improves compression.
    return (
        nonempty_buckets,
        np.argsort(buckets, kind="stable"),
        counts_to_offsets(counts[nonempty_buckets]),
    )


def _preaggregate_keys(
    keys: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Count the keys shared within this batch, and pack the low 32 bits of each distinct key with its owner."""
    is_shared, is_representative = _flag_shared_keys(keys, owners)
    owner_counts = _count_by_owner(owners[is_shared])
    keys = keys[is_representative]
    owners = np.where(is_shared, _COUNTED_SENTINEL, owners)[is_representative]
    nonempty_buckets, order, offsets = _bucket_hashes(keys, n_buckets)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "keys": pack_binary_array(keys.astype(np.uint32)[order], offsets),
            "owners": pack_binary_array(owners[order], offsets),
            "tally": pack_binary_array(
                owner_counts.ravel(),
                2
                * (
                    np.arange(len(nonempty_buckets) + 1)
                    * len(owner_counts)
                    // len(nonempty_buckets)
                ),
            ),
        }
    )


def _count_shared_in_bucket(blocks: pa.Table, n_buckets: int) -> pa.Table:
    """Count the shared keys in one bucket, then re-bucket the counts by owner."""
    keys, owners, partial_counts = (
        unpack_binary_array(blocks[name].combine_chunks(), dtype)[0]
        for name, dtype in [
            ("keys", np.uint32),
            ("owners", np.int64),
            ("tally", np.int64),
        ]
    )
    is_shared, _ = _flag_shared_keys(keys, owners)
    owner_counts = np.vstack(
        [_count_by_owner(owners[is_shared]), partial_counts.reshape(-1, 2)]
    )
    nonempty_buckets, order, offsets = _bucket_hashes(owner_counts[:, 0], n_buckets)
    return pa.table(
        {
            "bucket": nonempty_buckets,
            "tally": pack_binary_array(owner_counts[order].ravel(), 2 * offsets),
        }
    )


def _sum_owner_counts(tallies: pa.Table) -> pa.Table:
    owners, counts = (
        unpack_binary_array(tallies["tally"].combine_chunks(), np.int64)[0]
        .reshape(-1, 2)
        .T
    )
    unique_owners, owner_indices = np.unique(owners, return_inverse=True)
    return pa.table(
        {
            "owner": unique_owners,
            "n_shared": np.bincount(owner_indices, counts).astype(np.int64),
        }
    )
