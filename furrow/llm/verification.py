"""Compare two small blocks of shingle sets within one task, without materializing dissimilar pairs as rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm.batches import from_list_array
from furrow.parallel import get_max_parallelism

# Identifies a pair of blocks. Each block is one partition (`part`) of a group of sets (`family`).
BLOCK_PAIR_KEY = ["family", "part", "other_family", "other_part"]
_COLUMNS_PER_BATCH = 4096


class _Member(NamedTuple):
    tile: tuple[int, ...]
    is_other: bool
    label: int
    shingles: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class JaccardVerifier:
    """Find pairs of sets that share a key, pass all `filters` and have a Jaccard similarity of at least `threshold`.

    Each filter maps a set to a signature. A pair passes the filter if its two signatures intersect.
    """

    threshold: Fraction
    filters: Sequence[Callable[[np.ndarray], np.ndarray]] = ()

    def links(self, members: DataFrame, all_edges: bool) -> DataFrame:
        """Return edges (`a`, `b`) between the labels of similar sets on opposite sides of each block pair.

        `members` has the `BLOCK_PAIR_KEY` columns, the side flag `is_other`, and each set's `label`, `shingles` and
        `keys`. Unless `all_edges` is set, a block pair emits at most one edge per label, preserving connectivity.
        """

        def verify_block_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_pair, pair_members in groupby(
                _iter_members(batches), key=lambda member: member.tile
            ):
                sides = ([], [])
                for member in pair_members:
                    sides[member.is_other].append(member)
                a, b = self._similar_labels(*sides)
                edge_mask = a < b if block_pair[:2] == block_pair[2:] else a != b
                if edge_mask.any():
                    edges = a[edge_mask], b[edge_mask]
                    yield pa.record_batch(
                        list(edges if all_edges else _to_star_edges(*edges)), ["a", "b"]
                    )

        partitioned = members.repartition(
            get_max_parallelism(members.sparkSession), *BLOCK_PAIR_KEY
        ).sortWithinPartitions(*BLOCK_PAIR_KEY)
        return partitioned.mapInArrow(verify_block_pairs, "a bigint, b bigint")

    def _similar_labels(
        self, left: list[_Member], right: list[_Member]
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = (
            _intersection_sizes(
                *([member.keys for member in side] for side in (left, right))
            )
            > 0
        )
        for signature_fn in self.filters:
            left, right, is_candidate = _drop_unpaired_members(
                left, right, is_candidate
            )
            is_candidate &= (
                _intersection_sizes(
                    *(
                        [signature_fn(member.shingles) for member in side]
                        for side in (left, right)
                    )
                )
                > 0
            )
        left, right, is_candidate = _drop_unpaired_members(left, right, is_candidate)
        intersection = _intersection_sizes(
            *([member.shingles for member in side] for side in (left, right))
        )
        union = (
            np.add.outer(
                *([len(member.shingles) for member in side] for side in (left, right))
            )
            - intersection
        )
        is_similar = is_candidate & (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        left_labels, right_labels = (
            np.array([member.label for member in side], np.int64)
            for side in (left, right)
        )
        rows, columns = np.nonzero(is_similar)
        return left_labels[rows], right_labels[columns]


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_Member]:
    for batch in batches:
        block_pairs = zip(
            *(batch[name].to_pylist() for name in BLOCK_PAIR_KEY), strict=True
        )
        flat_lists = from_list_array(batch["shingles"]), from_list_array(batch["keys"])
        lists = (np.split(values, offsets[1:-1]) for values, offsets in flat_lists)
        yield from map(
            _Member,
            block_pairs,
            batch["is_other"].to_pylist(),
            batch["label"].to_pylist(),
            *lists
        )


def _drop_unpaired_members(
    left: list[_Member], right: list[_Member], is_candidate: np.ndarray
) -> tuple[list[_Member], list[_Member], np.ndarray]:
    """Drop members that do not appear in any candidate pair."""
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    return (
        list(compress(left, row_mask)),
        list(compress(right, column_mask)),
        is_candidate[row_mask][:, column_mask],
    )


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets as a product of incidence matrices."""
    sizes = np.zeros((len(left), len(right)), np.int64)
    if not sizes.size:
        return sizes
    sets = [*left, *right]
    rows = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    is_on_side = np.zeros((2, len(elements)), bool)
    is_on_side[(rows >= len(left)).astype(np.int8), codes] = True
    is_common = is_on_side.all(axis=0)
    n_common = int(is_common.sum())
    entry_mask = is_common[codes]
    rows = rows[entry_mask]
    columns = (np.cumsum(is_common) - 1)[codes[entry_mask]]
    for start in range(0, n_common, _COLUMNS_PER_BATCH):
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_common - start)), np.float32
        )
        in_batch = (start <= columns) & (columns < start + _COLUMNS_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each non-root label to the smallest label in its connected component."""
    labels, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    neighbours = np.roll(codes, len(a))
    roots = np.arange(len(labels))
    while (roots[codes] != roots[neighbours]).any():
        np.minimum.at(roots, codes, roots[neighbours])
        roots = roots[roots]
    is_leaf = roots != np.arange(len(labels))
    return labels[is_leaf], labels[roots[is_leaf]]
