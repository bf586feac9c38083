"""Sliding-window statistics and image pyramids."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.functions.grid import cell_to_block
from furrow.operators.chips import explode_to_blocks

BLOCK_SIZE = 256


def compute_window_statistics(
    image: DataFrame, layer: str, radius: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the values within `radius` cells of each non-null cell.

    The image is shuffled once, into blocks with a halo of `radius` cells, and each block is processed as a small array.
    """

    def compute_block_statistics(
        block_key: tuple[pa.Scalar, ...], cells: pa.Table
    ) -> pa.Table:
        gx, gy, values = (cells[column].to_numpy() for column in ("gx", "gy", layer))
        in_block = (gx // block_size == block_key[0].as_py()) & (
            gy // block_size == block_key[1].as_py()
        )

        def aggregate_windows(
            reducer: np.ufunc, inputs: np.ndarray | float, identity: float
        ) -> np.ndarray:
            return _reduce_windows(
                gx - gx.min(), gy - gy.min(), inputs, reducer, identity, radius
            )[in_block]

        count = aggregate_windows(np.add, 1.0, 0.0)
        return pa.table(
            {
                "gx": gx[in_block],
                "gy": gy[in_block],
                layer: values[in_block],
                "n_cells": count.astype(np.int32),
                f"mean_{layer}": aggregate_windows(np.add, values, 0.0) / count,
                f"min_{layer}": aggregate_windows(np.minimum, values, np.inf),
                f"max_{layer}": aggregate_windows(np.maximum, values, -np.inf),
            }
        )

    schema = (
        f"gx bigint, gy bigint, {layer} double, n_cells int, "
        f"mean_{layer} double, min_{layer} double, max_{layer} double"
    )
    cells = image.filter(f"{layer} IS NOT NULL").selectExpr(
        "gx", "gy", f"double({layer}) AS {layer}"
    )
    return (
        explode_to_blocks(cells, block_size, radius)
        .groupBy("block_x", "block_y")
        .applyInArrow(compute_block_statistics, schema)
    )


def build_pyramid(image: DataFrame, layer: str, top_level: int) -> DataFrame:
    """Build an image pyramid with `n_cells` and the layer mean per `level` and block (`x`, `y`).

    Levels run from 0 to `top_level`, with blocks of 2^level cells per side. Cells are repartitioned once by top-level
    block, so all levels are aggregated without another shuffle.
    """
    return (
        image.filter(f"{layer} IS NOT NULL")
        .withColumns(cell_to_block(1 << top_level))
        .repartition("block_x", "block_y")
        .selectExpr("*", f"explode(sequence(0, {top_level})) AS level")
        .selectExpr("*", "shiftright(gx, level) AS x", "shiftright(gy, level) AS y")
        .groupBy("block_x", "block_y", "level", "x", "y")
        .agg(expr("count(*) AS n_cells"), expr(f"avg({layer}) AS {layer}"))
        .drop("block_x", "block_y")
    )


def _reduce_windows(
    x: np.ndarray,
    y: np.ndarray,
    values: np.ndarray | float,
    reducer: np.ufunc,
    identity: float,
    radius: int,
) -> np.ndarray:
    """Reduce the square window around each cell (x, y) as a separable filter, one axis at a time."""
    window_size = 2 * radius + 1
    grid = np.full((y.max() + window_size, x.max() + window_size), identity)
    grid[y + radius, x + radius] = values
    for _ in range(2):
        grid = reducer.reduce(
            sliding_window_view(grid, window_size, axis=0), axis=-1
        ).T.copy()
    return grid[y, x]
