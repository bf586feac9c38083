"""Bloom-style prefilters that drop non-matching rows at scan time, before a shuffle.

The wanted keys are hashed into a bitmap of at most about a million words regardless of key count, so it can always be
broadcast without a size check. Prefiltering is only an optimisation: false positives are possible, so the caller must
follow it with an exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    expr,
    getbit,
    pmod,
    shiftright,
    xxhash64,
)

from furrow.functions.grid import cell_to_block
from furrow.operators.chips import explode_to_blocks

BITMAP_BITS = 1 << 26
# At this key count, the false positive rate is about 1 in 8.
MAX_BLOCKS = BITMAP_BITS // 8
# Multipliers of the smallest block size. At the largest, fewer than `MAX_BLOCKS` blocks cover the whole globe.
_COARSENING_FACTORS = (1, 4, 16, 64, 256, 1024)


def prefilter(rows: DataFrame, wanted: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop most rows whose key is not in `wanted`. Some false positives may remain."""
    bit_index = pmod(xxhash64(*key_cols), BITMAP_BITS)
    # Cast to a common schema, since equal keys need the same types to produce the same hash.
    wanted_bits = wanted.to(rows.select(*key_cols).schema.toNullable()).select(
        bit_index.alias("bit")
    )
    bitmap = wanted_bits.groupBy(expr("bit div 64 AS word_number")).agg(
        expr("bit_or(1L << int(bit % 64)) AS word")
    )
    is_set = (shiftright(bit_index, 6) == bitmap.word_number) & (
        getbit(bitmap.word, (bit_index % 64).cast("int")) == 1
    )
    return rows.join(broadcast(bitmap), is_set, "semi")


def near_cells(
    rows: DataFrame,
    wanted: DataFrame,
    by: Sequence[str] = (),
    margin: int = 0,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Drop most rows that are not within `margin` cells of a `wanted` cell with the same `by` values.

    Cells are matched by block, with the block size increased as needed to keep the block count within `max_blocks`.
    `wanted` is read several times, so it should be staged.
    """
    sizes = [(2 * margin + 1) * factor for factor in _COARSENING_FACTORS]
    block_size = sizes[0]
    if wanted.count() > max_blocks:
        block_hashes = (xxhash64(*by, *cell_to_block(size).values()) for size in sizes)
        n_blocks = wanted.select(*map(approx_count_distinct, block_hashes)).first()
        block_size = next(
            (
                size
                for size, count in zip(sizes, n_blocks, strict=True)
                if count <= max_blocks
            ),
            sizes[-1],
        )
    rows_with_block = rows.withColumns(cell_to_block(block_size))
    wanted_blocks = explode_to_blocks(wanted, block_size, margin)
    return prefilter(
        rows_with_block, wanted_blocks, [*by, "block_x", "block_y"]
    ).select(*rows.columns)
