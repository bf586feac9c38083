"""Connected-component labelling of cells into fields, using 4-connectivity.

Cells are first grouped into fragments, the connected components within each square block. Only edges between fragments
across block boundaries enter the iterative graph step, so its input is orders of magnitude smaller than the image.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.functions.grid import cell_to_block
from furrow.operators.components import find_connected_components
from furrow.sources.workspace import stage

BLOCK_SIZE = 512


def find_connected_fields(cells: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one row per connected field, keyed by its cell with the lowest `gx`, then `gy`.

    `cells` must be unique on (`gx`, `gy`). `perimeter` counts unshared cell sides, including those around holes.
    """
    fragments = stage(_build_fragments(cells, block_size))
    edges = stage(_find_adjacent_fragments(fragments, block_size))
    roots = find_connected_components(edges).withColumnRenamed("node", "fragment")
    partial_aggs = fragments.drop("rim").unionByName(
        edges.selectExpr("a AS fragment", "n_joins"), allowMissingColumns=True
    )
    agg_exprs = [
        "sum(n_cells) AS n_cells",
        "4 * sum(n_cells) - 2 * sum(n_joins) AS perimeter",
        "max(max_gx) AS max_gx",
        "min(min_gy) AS min_gy",
        "max(max_gy) AS max_gy",
    ]
    return (
        partial_aggs.join(roots, "fragment", "left")
        .selectExpr(
            "*",
            "coalesce(root, fragment).gx AS gx",
            "coalesce(root, fragment).gy AS gy",
        )
        .groupBy("gx", "gy")
        .agg(*map(expr, agg_exprs))
    )


def _build_fragments(cells: DataFrame, block_size: int) -> DataFrame:
    """Return each fragment's size, extent, shared side count (`n_joins`) and cells on the block boundary (`rim`)."""
    on_boundary = f"pmod(gx, {block_size}) IN (0, {block_size - 1}) OR pmod(gy, {block_size}) IN (0, {block_size - 1})"
    agg_exprs = [
        "count(*) AS n_cells",
        "sum(n_joins) AS n_joins",
        "max(gx) AS max_gx",
        "min(gy) AS min_gy",
        "max(gy) AS max_gy",
        f"collect_list(struct(gx, gy)) FILTER (WHERE {on_boundary}) AS rim",
    ]
    return (
        cells.select("gx", "gy")
        .withColumns(cell_to_block(block_size))
        .groupBy("block_x", "block_y")
        .applyInArrow(
            _label_block,
            "gx bigint, gy bigint, first_gx bigint, first_gy bigint, n_joins bigint",
        )
        .groupBy(expr("struct(first_gx AS gx, first_gy AS gy) AS fragment"))
        .agg(*map(expr, agg_exprs))
    )


def _find_adjacent_fragments(fragments: DataFrame, block_size: int) -> DataFrame:
    """Return fragment pairs (`a`, `b`) that are adjacent across a block boundary, with their shared side count."""
    # Key each side by its midpoint in half-cell units, so both adjacent cells produce the same key.
    midpoints = "stack(4, x, y + 1, x + 2, y + 1, x + 1, y, x + 1, y + 2) AS (x, y)"
    return (
        fragments.selectExpr("fragment", "inline(rim)")
        .selectExpr("fragment", "2 * gx AS x", "2 * gy AS y")
        .selectExpr("fragment", midpoints)
        .filter(f"pmod(x, {2 * block_size}) = 0 OR pmod(y, {2 * block_size}) = 0")
        .groupBy("x", "y")
        .agg(expr("min(fragment) AS a"), expr("max(fragment) AS b"))
        .filter("a != b")
        .groupBy("a", "b")
        .agg(expr("count(*) AS n_joins"))
    )


def _label_block(cells: pa.Table) -> pa.Table:
    """Label each cell with its fragment's first cell using union-find, and count its east and north neighbours."""
    cells = cells.sort_by([("gx", "ascending"), ("gy", "ascending")])
    gx = cells["gx"].to_numpy()
    gy = cells["gy"].to_numpy()
    x, y = gx - gx.min(), gy - gy.min()
    parent = np.arange(len(gx))
    index_grid = np.full((x.max() + 2, y.max() + 2), -1)
    index_grid[x, y] = parent
    neighbours = np.stack([index_grid[x + 1, y], index_grid[x, y + 1]])
    has_edge = neighbours >= 0
    src = np.nonzero(has_edge)[1]
    dst = neighbours[has_edge]
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.table(
        {
            "gx": gx,
            "gy": gy,
            "first_gx": gx[parent],
            "first_gy": gy[parent],
            "n_joins": has_edge.sum(axis=0),
        }
    )
