"""Summary statistics for profiling pixel tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    xxhash64,
)

from furrow.functions.grid import CELL_KEY, cell_to_block
from furrow.functions.spectral import CLOUD_STATES, cloud_state

_CELL_SKETCH_BITS = 15


def compute_band_statistics(pixels: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Return the non-null count, null count, minimum, maximum and mean per band. `pixels` must be deduplicated."""
    stats_sql = ", ".join(
        f"""struct('{band}' AS band, count({band}) AS n_values, count(*) - count({band}) AS n_masked,
                   min({band}) AS min_value, max({band}) AS max_value, avg({band}) AS mean_value)"""
        for band in bands
    )
    return pixels.selectExpr(f"array({stats_sql}) AS bands").select(inline("bands"))


def count_cloud_states(pixels: DataFrame) -> DataFrame:
    """Count each scene's distinct pixels, in total (`n_pixels`) and per cloud state (`n_<state>`).

    Each pixel sets one bit in a bitmask for its 8x8 block. This deduplicates pixels, and only bitmasks are shuffled.
    """
    pixel_bit = expr("shiftleft(1L, int(8 * pmod(gy, 8) + pmod(gx, 8)))")
    block_counts = (
        pixels.withColumns({"state": cloud_state(), **cell_to_block(8)})
        .groupBy("scene_id", "block_x", "block_y", "state")
        .agg(bit_count(bit_or(pixel_bit)).alias("n_pixels"))
    )
    state_counts = [
        expr(f"sum(IF(state = '{state}', n_pixels, 0)) AS n_{state}")
        for state in CLOUD_STATES
    ]
    return block_counts.groupBy("scene_id").agg(
        F.sum("n_pixels").alias("n_pixels"), *state_counts
    )


def estimate_coverage(pixels: DataFrame, period_col: str) -> DataFrame:
    """Return each period's scene count and approximate distinct cell counts, both per period and cumulative.

    Cells are counted with mergeable HyperLogLog sketches, so no pixel rows are shuffled and the cumulative window
    processes only one row per period.
    """
    period_sketches = (
        pixels.groupBy("scene_id", period_col)
        .agg(hll_sketch_agg(xxhash64(*CELL_KEY), _CELL_SKETCH_BITS).alias("cells"))
        .groupBy(period_col)
        .agg(count("*").alias("n_scenes"), hll_union_agg("cells").alias("cells"))
    )
    cells_to_date = hll_union_agg("cells").over(Window.orderBy(period_col))
    estimates = {
        "n_cells": hll_sketch_estimate("cells"),
        "n_cells_to_date": hll_sketch_estimate(cells_to_date),
    }
    return period_sketches.withColumns(estimates).drop("cells")
