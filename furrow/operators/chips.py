"""Convert between cells and chips (rectangles of cells stored as row-major arrays, starting in the south-west)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from furrow.functions.formula import parse_band_formula
from furrow.functions.grid import block_index

CHIP_KEY = ("scene_id", "gx0", "gy0")
_POSITIONS_SQL = "sequence(0, width * height - 1)"


def deduplicate_chips(chips: DataFrame) -> DataFrame:
    """Deduplicate chips on `CHIP_KEY`."""
    return chips.dropDuplicates(list(CHIP_KEY))


def unpack_chips(
    chips: DataFrame, bands: Sequence[str], keep: Sequence[str] = ("scene_id",)
) -> DataFrame:
    """Explode chips into one row per cell, with `gx`, `gy` and a column per band. A null band is null in every cell."""
    arrays_sql = ", ".join(f"coalesce({band}, array())" for band in bands)
    cells_sql = f"inline(arrays_zip({_POSITIONS_SQL}, {arrays_sql})) AS (position, {', '.join(bands)})"
    return chips.selectExpr(*keep, "gx0", "gy0", "width", cells_sql).selectExpr(
        *keep, "gx0 + position % width AS gx", "gy0 + position div width AS gy", *bands
    )


def evaluate_formulas(
    chips: DataFrame, formulas: Mapping[str, str], bands: Sequence[str]
) -> DataFrame:
    """Return one row per chip and named formula, with the formula's per-cell values in the `result` array."""

    def evaluate(formula: str) -> Column:
        return transform(
            expr(_POSITIONS_SQL),
            lambda i: parse_band_formula(
                formula, {band: get(band, i) for band in bands}
            ),
        )

    results = [
        struct(lit(name).alias("formula"), evaluate(formula).alias("result"))
        for name, formula in formulas.items()
    ]
    return chips.select(*CHIP_KEY, inline(array(*results)))


def pack_chips(image: DataFrame, layer: str, chip_size: int) -> DataFrame:
    """Pack one image layer into aligned square chips, omitting empty ones. `n_values` counts the non-null cells."""

    def left_pad_with_nulls(cell: Column, index: Column) -> Column:
        previous_position = coalesce(get("cells", index - 1)["position"], lit(-1))
        return array_append(
            _null_array(cell["position"] - previous_position - 1), cell[layer]
        )

    x = pmod("gx", chip_size)
    y = pmod("gy", chip_size)
    cell = struct((y * chip_size + x).cast("int").alias("position"), layer)
    trailing_nulls = _null_array(
        chip_size * chip_size - 1 - element_at("cells", -1)["position"]
    )
    return (
        image.filter(isnotnull(layer))
        .groupBy((col("gx") - x).alias("gx0"), (col("gy") - y).alias("gy0"))
        .agg(sort_array(collect_list(cell)).alias("cells"))
        .withColumn("n_values", size("cells"))
        .withColumn(
            layer,
            concat(flatten(transform("cells", left_pad_with_nulls)), trailing_nulls),
        )
        .drop("cells")
    )


def explode_to_blocks(cells: DataFrame, block_size: int, margin: int) -> DataFrame:
    """Replicate each cell to every block (`block_x`, `block_y`) within `margin` cells of it."""
    for axis in "xy":
        first = block_index(f"g{axis} - {margin}", block_size)
        last = block_index(f"g{axis} + {margin}", block_size)
        cells = cells.withColumn(f"block_{axis}", explode(sequence(first, last)))
    return cells


def _null_array(count: Column) -> Column:
    return array_repeat(lit(None).cast("double"), count)
