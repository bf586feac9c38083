"""Land-cover products: cropland masks, majority votes, samples and changes over time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    expr,
    format_string,
    lag,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
)

from furrow.functions.grid import (
    CELL_KEY,
    CELL_GRID,
    COARSE_GRID,
    Grid,
    block_index,
    cell_to_block,
)
from furrow.functions.literals import typed_literal
from furrow.functions.periods import in_season
from furrow.operators.regions import RegionSet
from furrow.operators.sampling import sample_per_stratum
from furrow.settings import SCENE_CROP_CLASS

YEARLY, SCENES = "cover_yearly", "cover_scenes"


def majority_vote(df: DataFrame, by: Sequence[str], label_col: str) -> DataFrame:
    """Return the most frequent label per group, breaking ties by the lowest label."""
    votes = df.groupBy(*by, label_col).agg(expr("count(*) AS n_votes"))
    return votes.groupBy(*by).agg(_majority_label_expr(label_col))


def majority_cover(cover_scenes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cell's most frequent `label` across its labelled scenes, breaking ties by the lowest label.

    `n_obs` counts the labelled scenes and `n_votes` those with the majority label. `mean_crops` is the mean cropland
    probability across all labelled scenes.
    """
    group_cols = [*by, "gx", "gy"]
    votes = (
        cover_scenes.filter("label IS NOT NULL")
        .dropDuplicates(["scene_id", "gx", "gy"])
        .groupBy(*group_cols, "label")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n_votes",
                    "sum(crops) AS sum_crops",
                    "count(crops) AS n_crops",
                ],
            )
        )
    )
    return votes.groupBy(*group_cols).agg(
        expr("sum(n_votes) AS n_obs"),
        _majority_label_expr("label"),
        expr("max(n_votes) AS n_votes"),
        expr("try_divide(sum(sum_crops), sum(n_crops)) AS mean_crops"),
    )


def seasonal_yearly_cover(cover_yearly: DataFrame, regions: RegionSet) -> DataFrame:
    """Return the maximum in-season `cover_class` per coarse cell in each region that uses the yearly maps."""
    return _get_seasonal_cover(
        cover_yearly, regions, YEARLY, COARSE_GRID, "map_date", "lc_type1"
    )


def get_seasonal_scene_cover(cover_scenes: DataFrame, regions: RegionSet) -> DataFrame:
    """Return the maximum in-season `cover_class` per cell in each region that uses the per-scene product."""
    return _get_seasonal_cover(
        cover_scenes, regions, SCENES, CELL_GRID, "acq_ts", "label"
    )


def with_cropland(cover: DataFrame, regions: RegionSet) -> DataFrame:
    """Add `cropland`: 1 where `cover_class` is the region's code for cropland, else 0."""
    with_crop_class = regions.with_settings(cover, "crop_class")
    return with_crop_class.selectExpr(
        *cover.columns, "int(cover_class = crop_class) AS cropland"
    )


def with_coordinates(cells: DataFrame, grid: Grid = COARSE_GRID) -> DataFrame:
    """Add the `latitude` and `longitude` of each grid cell's centre."""
    return cells.withColumns(
        {"latitude": grid.centre_lat(), "longitude": grid.centre_lon()}
    )


def generate_cropland_samples(
    cover_yearly: DataFrame,
    cover_scenes: DataFrame,
    regions: RegionSet,
    sample_sizes: Mapping[str, int],
    grid: Grid = COARSE_GRID,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified random sample of cropland and non-cropland cells as points with an `id`.

    `sample_sizes` maps each region to its sample size per class. Cells (`cx`, `cy`) are defined on `grid`. A finer
    product is downsampled by majority vote over all subcells, including those outside the region boundary. A coarser
    product is upsampled by assigning its class to every cell it covers.
    """
    yearly_regions = _filter_regions_by_source(regions, YEARLY)
    scene_regions = _filter_regions_by_source(regions, SCENES)
    yearly_maps = _map_coarse_cells_to_grid(
        _filter_labelled_in_season(
            cover_yearly, yearly_regions, "map_date", "lc_type1"
        ),
        grid,
    )
    labels = _filter_labelled_in_season(cover_scenes, scene_regions, "acq_ts", "label")
    labels = labels.withColumns(
        cell_to_block(CELL_GRID.cells_per_degree // grid.cells_per_degree, "cx", "cy")
    )
    cell_cols = ["cx", "cy", "gx", "gy"]
    subcells = _aggregate_max_class(
        yearly_maps, yearly_regions, grid, cell_cols, "map_date", "lc_type1"
    ).unionByName(
        _aggregate_max_class(labels, scene_regions, grid, cell_cols, "acq_ts", "label")
    )
    candidates = with_cropland(
        majority_vote(subcells, ["region", "cx", "cy"], "cover_class"), regions
    )
    stratum_size = try_element_at(
        typed_literal(sample_sizes, "map<string, int>"), "region"
    )
    max_size = max(sample_sizes.values(), default=0)
    sampled = sample_per_stratum(
        candidates, ["region", "cropland"], ["cx", "cy"], max_size, seed, stratum_size
    )
    return (
        with_coordinates(sampled, grid)
        .withColumn("id", _sample_id_expr(regions, grid))
        .select("region", "cx", "cy", "id", "latitude", "longitude", "cropland")
    )


def build_yearly_histories(cover_yearly: DataFrame) -> DataFrame:
    """Collect each coarse cell's distinct labelled (`map_date`, `lc_type1`) entries into a date-sorted `history`."""
    return (
        cover_yearly.filter("lc_type1 IS NOT NULL")
        .groupBy("cx", "cy")
        .agg(expr("sort_array(collect_set(struct(map_date, lc_type1))) AS history"))
    )


def extract_yearly_transitions(
    histories: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return (`from_date`, `from_class`, `to_class`) for each pair of consecutive history entries one year apart."""
    return (
        histories.selectExpr(
            *keep_cols,
            "inline(arrays_zip(history, slice(history, 2, size(history)))) AS (earlier, later)",
        )
        .filter("later.map_date = add_months(earlier.map_date, 12)")
        .selectExpr(
            *keep_cols,
            "earlier.map_date AS from_date",
            "earlier.lc_type1 AS from_class",
            "later.lc_type1 AS to_class",
        )
    )


def count_cropland_changes(
    labels: DataFrame, crop_class: int = SCENE_CROP_CLASS
) -> DataFrame:
    """Return each cell's latest label and its number of transitions to and from cropland.

    `labels` must contain deduplicated, labelled observations. They are range-partitioned by cell and time, then
    pre-aggregated per cell and partition (`stretch`). Only these partial aggregates are merged in a single task,
    which avoids skew from cells with many scenes.
    """
    was_crop = lag("is_crop").over(
        Window.partitionBy(*CELL_KEY, "stretch").orderBy("acq_ts", "scene_id")
    )
    partial_aggs = (
        labels.select(*CELL_KEY, "acq_ts", "scene_id", "label")
        .repartitionByRange(*CELL_KEY, "acq_ts", "scene_id")
        .withColumns(
            {"stretch": spark_partition_id(), "is_crop": col("label") == crop_class}
        )
        .withColumn("was_crop", was_crop)
        .groupBy(*CELL_KEY, "stretch")
        .agg(
            expr("count(*) AS n_obs"),
            expr("count_if(is_crop AND NOT was_crop) AS n_gains"),
            expr("count_if(was_crop AND NOT is_crop) AS n_losses"),
            expr("bool_or(is_crop AND was_crop IS NULL) AS starts_as_crop"),
            expr("max(struct(acq_ts, scene_id, label, is_crop)) AS last"),
        )
    )
    return (
        partial_aggs.withColumn(
            "was_crop",
            lag("last.is_crop").over(Window.partitionBy(*CELL_KEY).orderBy("stretch")),
        )
        .groupBy(*CELL_KEY)
        .agg(
            expr("sum(n_obs) AS n_obs"),
            expr("max(last).label AS label"),
            expr("max(last).acq_ts AS last_ts"),
            expr("sum(n_gains) + count_if(starts_as_crop AND NOT was_crop) AS n_gains"),
            expr(
                "sum(n_losses) + count_if(was_crop AND NOT starts_as_crop) AS n_losses"
            ),
        )
    )


def _majority_label_expr(label_col: str) -> Column:
    return expr(f"min_by({label_col}, struct(-n_votes, {label_col})) AS {label_col}")


def _filter_labelled_in_season(
    cover: DataFrame, regions: RegionSet, time_col: str, label_col: str
) -> DataFrame:
    return cover.filter(f"{label_col} IS NOT NULL").filter(
        regions.in_any_season(time_col)
    )


def _filter_regions_by_source(regions: RegionSet, source: str) -> RegionSet:
    return regions.only(lambda region: region.cover_source == source)


def _map_coarse_cells_to_grid(coarse_cells: DataFrame, grid: Grid) -> DataFrame:
    """Explode each coarse cell into the grid cells (`cx`, `cy`) it overlaps, storing its corner in (`gx`, `gy`)."""
    target_size, coarse_size = (
        CELL_GRID.cells_per_degree // g.cells_per_degree for g in (grid, COARSE_GRID)
    )
    for axis in "xy":
        first = block_index(f"g{axis}", target_size)
        last = block_index(f"g{axis} + {coarse_size - 1}", target_size)
        with_corner = coarse_cells.withColumn(f"g{axis}", col(f"c{axis}") * coarse_size)
        coarse_cells = with_corner.withColumn(
            f"c{axis}", explode(sequence(first, last))
        )
    return coarse_cells


def _get_seasonal_cover(
    cover: DataFrame,
    regions: RegionSet,
    source: str,
    grid: Grid,
    time_col: str,
    label_col: str,
) -> DataFrame:
    source_regions = _filter_regions_by_source(regions, source)
    return _aggregate_max_class(
        _filter_labelled_in_season(cover, source_regions, time_col, label_col),
        source_regions,
        grid,
        [grid.x, grid.y],
        time_col,
        label_col,
    )


def _aggregate_max_class(
    cover: DataFrame,
    regions: RegionSet,
    clip_grid: Grid,
    cell_cols: Sequence[str],
    time_col: str,
    label_col: str,
) -> DataFrame:
    """Return the maximum in-season label per region and cell as `cover_class`.

    Rows are clipped to the regions before the shuffle because a product may cover a much larger extent.
    """
    clipped = regions.index.join_places(
        cover, clip_grid.centre_lon(), clip_grid.centre_lat()
    )
    return (
        regions.with_season(clipped)
        .filter(in_season(time_col))
        .groupBy("region", *cell_cols)
        .agg(expr(f"max({label_col}) AS cover_class"))
    )


def _sample_id_expr(regions: RegionSet, grid: Grid) -> Column:
    """Build a unique sample ID: 'ID_' plus the hex-encoded region (3 digits), grid column (5) and grid row (4).

    Grids finer than the coarse grid use more digits as needed.
    """
    parts = [
        format_string("ID_%03x", array_position(regions.name_array(), col("region")))
    ]
    for axis, degrees, min_digits in (("cx", 360, 5), ("cy", 180, 4)):
        digits = max(min_digits, len(f"{degrees * grid.cells_per_degree:x}"))
        parts.append(format_string(f"%0{digits}x", pmod(axis, 16**digits)))
    return concat(*parts)
