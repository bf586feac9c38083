"""Build composite images by aggregating the observations of each cell.

Each composite has one row per cell and combination of the scene columns `by`. Layers are aggregated independently,
ignoring nulls, and are null if they have no values. Where present, `n_obs` is the cell's observation count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    element_at,
    expr,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from furrow.functions.grid import CELL_KEY, cell_to_block
from furrow.functions.spectral import Layer
from furrow.operators.collection import SceneCollection
from furrow.operators.copies import repartition_with_partial_dedup
from furrow.operators.prefilters import prefilter
from furrow.operators.quantiles import compute_weighted_medians
from furrow.operators.scenes import find_scenes_over_depth_limit
from furrow.sources.workspace import stage

# Maximum number of observations per cell to collect in memory.
MAX_STACK_DEPTH = 10_000
# Zone side length in cells. About a million zones cover the globe, so any list of zones can be broadcast.
_ZONE_SIZE = 2500


def maximum(collection: SceneCollection, by: Sequence[str] = ()) -> DataFrame:
    """Compute the maximum of each layer."""
    return _aggregate_cells(
        collection.observations(by),
        by,
        [f"max({layer}) AS {layer}" for layer in collection.layers],
    )


def maximum_with_count(
    collection: SceneCollection, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the maximum of each layer, along with `n_obs`."""
    return _aggregate_distinct_observations(collection, by, "max({})")


def mean(collection: SceneCollection, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean of each layer, along with `n_obs`."""
    return _aggregate_distinct_observations(collection, by, "avg({})")


def median(
    collection: SceneCollection,
    by: Sequence[str] = (),
    max_stack: int = MAX_STACK_DEPTH,
    cells_together: bool = False,
) -> DataFrame:
    """Compute the exact median of each layer (the mean of the middle two for an even count), along with `n_obs`.

    Each cell's stack of observations is sorted in memory. Skewed zones, where a cell has more than `max_stack`
    observations, use a distributed search that gives the same result. With `cells_together`, the sorted stacks are
    partitioned by cell only, so further per-cell aggregation of the medians needs no shuffle.
    """
    skewed_zones = _find_skewed_zones(collection, by, max_stack)
    if skewed_zones is None:
        return _median_by_sort(collection, by, cells_together)

    def join_skewed_zones(pixels: DataFrame, how: str) -> DataFrame:
        return pixels.withColumns(cell_to_block(_ZONE_SIZE)).join(
            broadcast(skewed_zones), skewed_zones.columns, how
        )

    unskewed = collection.transform(join_skewed_zones, "anti")
    skewed = collection.transform(join_skewed_zones, "semi")
    return _median_by_sort(unskewed, by, cells_together).unionByName(
        _median_by_search(skewed, by)
    )


def mosaic(collection: SceneCollection, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest non-null value of each layer, ordered by `scene_order`."""
    return last_non_null_values(
        collection.observations([*by, "scene_order"]),
        list(collection.layers),
        "scene_order",
        by,
    )


# Composite methods available for model training, by name. The mosaic requires scenes with a `scene_order` column.
COMPOSITE_METHODS = {"max": maximum, "mean": mean, "median": median, "mosaic": mosaic}


def last_non_null_values(
    images: DataFrame, layers: Sequence[str], order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the last non-null value of each layer by `order_col`, so masked cells fall back to older images."""
    agg_exprs = [
        f"max_by({layer}, {order_col}) FILTER (WHERE {layer} IS NOT NULL) AS {layer}"
        for layer in layers
    ]
    return _aggregate_cells(images, by, agg_exprs)


def first_observation(collection: SceneCollection) -> DataFrame:
    """Return each cell's earliest observation as a whole row, including nulls. Ties go to the lowest scene ID."""
    return _select_observation(collection, F.min)


def latest_observation(collection: SceneCollection) -> DataFrame:
    """Return each cell's latest observation as a whole row, including nulls. Ties go to the highest scene ID."""
    return _select_observation(collection, F.max)


def unpivot_layers(
    df: DataFrame, layers: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the layer columns into (`layer`, `value`) rows, dropping null values."""
    return df.unpivot(list(id_cols), list(layers), "layer", "value").filter(
        "value IS NOT NULL"
    )


def _aggregate_cells(
    df: DataFrame, by: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    # Put the highest-cardinality key first: Spark compares it fastest when falling back to sort-based aggregation.
    aggregated = df.groupBy(*CELL_KEY, *by).agg(*map(expr, agg_exprs))
    return aggregated.selectExpr(
        *by, *(column for column in aggregated.columns if column not in by)
    )


def _aggregate_distinct_observations(
    collection: SceneCollection, by: Sequence[str], agg_template: str
) -> DataFrame:
    agg_exprs = [
        f"{agg_template.format(layer)} AS {layer}" for layer in collection.layers
    ]
    return _aggregate_cells(
        collection.distinct_observations(by), by, ["count(*) AS n_obs", *agg_exprs]
    )


def _select_observation(
    collection: SceneCollection, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    selected = agg_fn(struct("acq_ts", "scene_id", *collection.bands)).alias("picked")
    cells = (
        collection.pixels.groupBy(*CELL_KEY).agg(selected).select(*CELL_KEY, "picked.*")
    )
    return collection.to_layers(
        cells.select(*CELL_KEY, "scene_id", "acq_ts", *collection.bands)
    )


def _find_skewed_zones(
    collection: SceneCollection, by: Sequence[str], max_stack: int
) -> DataFrame | None:
    """Return zones where a cell exceeds `max_stack` pixels, or None. The catalog alone usually rules out skew."""
    candidate_scenes = find_scenes_over_depth_limit(collection.scenes, by, max_stack)
    if candidate_scenes is None:
        return None
    pixel_counts = (
        prefilter(collection.pixels, candidate_scenes, ["scene_id"])
        .groupBy(*CELL_KEY, *by)
        .count()
    )
    skewed_cells = pixel_counts.filter(col("count") > max_stack).withColumns(
        cell_to_block(_ZONE_SIZE)
    )
    zones = stage(skewed_cells.select("block_x", "block_y").distinct())
    return None if zones.isEmpty() else zones


def _median_by_sort(
    collection: SceneCollection, by: Sequence[str], cells_together: bool
) -> DataFrame:
    """Compute medians by in-memory sort. `collect_set` deduplicates both before and after the single shuffle."""
    pixels = (
        repartition_with_partial_dedup(collection.digital_numbers(by), CELL_KEY)
        if cells_together
        else collection.pixels
    )
    stacks = _aggregate_cells(
        pixels,
        by,
        [f"collect_set(struct(scene_id, {', '.join(collection.bands)})) AS stack"],
    )
    medians = [
        _median_of_stack(col("stack"), layer).alias(name)
        for name, layer in collection.layers.items()
    ]
    return stacks.select(
        *by, *CELL_KEY, size("stack").cast("bigint").alias("n_obs"), *medians
    )


def _median_of_stack(stack: Column, layer: Layer) -> Column:
    """Compute a layer's median, skipping the sort for one or two observations (the usual case for short periods)."""
    if layer.keeps_order:
        (band,) = layer.bands
        low, high = (
            layer.of({band: digital_number})
            for digital_number in _middle_values(stack[band])
        )
    else:
        low, high = _middle_values(transform(stack, layer.of))
    first, last = (layer.of(element_at(stack, position)) for position in (1, -1))
    pair_sum = coalesce(first, last) + coalesce(last, first)
    return when(size(stack) <= 2, pair_sum).otherwise(low + high) / 2


def _middle_values(values: Column) -> list[Column]:
    """Return the lower and upper medians of an array's non-null values. They are equal for an odd count."""
    nulls_first = sort_array(values)
    midpoint = (
        array_position(nulls_first, array_min(nulls_first)) + size(nulls_first)
    ) / 2
    return [
        element_at(nulls_first, position.cast("int"))
        for position in (floor(midpoint), ceil(midpoint))
    ]


def _median_by_search(collection: SceneCollection, by: Sequence[str]) -> DataFrame:
    key = [*by, *CELL_KEY]
    layers = list(collection.layers)
    observations = stage(collection.distinct_observations(by).drop("scene_id"))
    medians = compute_weighted_medians(
        unpivot_layers(observations, layers, key).withColumn("weight", lit(1)),
        [*key, "layer"],
    )
    pivoted = medians.groupBy(*key).pivot("layer", layers).max("median")
    return _aggregate_cells(observations, by, ["count(*) AS n_obs"]).join(
        pivoted, key, "left"
    )
