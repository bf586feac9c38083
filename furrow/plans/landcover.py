"""Jobs for the two existing land-cover products: yearly coarse-grid maps and per-scene fine-grid labels."""

import logging
from collections.abc import Mapping
from types import MappingProxyType

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, year

from furrow.functions.grid import (
    CELL_KEY,
    COARSE_GRID,
    REGION_CELL_KEY,
    coarse_cell_area_km2,
    cell_to_coarse_cell,
    grid_at_scale,
)
from furrow.functions.periods import in_season
from furrow.operators import cover
from furrow.operators.accuracy import (
    METRIC_COLUMNS,
    compute_confusion_matrices,
    unpivot_confusion_matrices,
    with_accuracy_metrics,
    with_best_flag,
)
from furrow.operators.fields import find_connected_fields
from furrow.operators.polygons import AreaIndex
from furrow.operators.prefilters import near_cells, prefilter
from furrow.operators.sampling import sample_per_stratum
from furrow.operators.skew import skew_join
from furrow.parallel import map_concurrently
from furrow.plans.study import Study, load_labelled_points
from furrow.settings import (
    COVER_SAMPLE_METRES,
    COVER_SAMPLE_SIZE,
    SCENE_CROP_CLASS,
    YEARLY_CROP_CLASS,
)
from furrow.sources.archive import Archive
from furrow.sources.files import to_safe_path_segment
from furrow.sources.point_files import COVER_SAMPLES, write_points
from furrow.sources.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)

# The SQL cropland predicate for each existing map, in order of preference.
EXISTING_MAPS = {
    "yearly": f"lc_type1 = {YEARLY_CROP_CLASS}",
    "scene_label": f"label = {SCENE_CROP_CLASS}",
    "scene_probability": "crops >= 0.5",
}


def cropland_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a binary cropland mask from each region's land-cover source, clipped to the region.

    (`x`, `y`) is a cell in the source's native grid. Its class is the maximum class code observed during the season.
    """
    study = Study.open(spark, data_dir)
    yearly_cover = cover.seasonal_yearly_cover(
        study.archive.table("cover_yearly"), study.regions
    )
    scene_cover = cover.get_seasonal_scene_cover(
        study.archive.table("cover_scenes"), study.regions
    )
    cells = yearly_cover.withColumnsRenamed({"cx": "x", "cy": "y"}).unionByName(
        scene_cover.withColumnsRenamed({"gx": "x", "gy": "y"})
    )
    mask = study.regions.with_settings(
        cover.with_cropland(cells, study.regions), "cover_source"
    )
    return mask.select("region", "x", "y", "cover_source", "cover_class", "cropland")


def landcover_sample_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = COVER_SAMPLE_SIZE,
    region_sizes: Mapping[str, int] = MappingProxyType({}),
    metres: int = COVER_SAMPLE_METRES,
    seed: int = 0,
) -> DataFrame:
    """Sample additional labels from the land-cover maps and export them as CSV to `samples/<region>`.

    Samples up to `size` cropland and `size` non-cropland cells per region. `region_sizes` overrides `size` for
    individual regions, and `metres` sets the cell width.
    """
    study = Study.open(spark, data_dir)
    sizes = dict.fromkeys(study.regions.names, size) | dict(region_sizes)
    return export_cover_samples(
        study.only(list(sizes)),
        resolve_output_folder(spark, out_dir),
        sizes,
        metres,
        seed,
    )


def stratified_cover_sample(
    spark: SparkSession, data_dir: str, *, size: int = COVER_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample `size` coarse cells per class and yearly map, with their centres. Smaller classes are kept in full."""
    candidates = (
        Archive(spark, data_dir)
        .table("cover_yearly")
        .filter("lc_type1 IS NOT NULL")
        .distinct()
    )
    return cover.with_coordinates(
        sample_per_stratum(
            candidates, ["map_date", "lc_type1"], ["cx", "cy"], size, seed
        )
    )


def cover_mode_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-scene land cover into one fine-grid map per calendar year by majority vote."""
    return _compute_yearly_majority(Archive(spark, data_dir)).selectExpr(
        "*", f"int(label = {SCENE_CROP_CLASS}) AS cropland"
    )


def cover_product_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products classify each coarse cell as cropland in each year: both, neither or only one.

    The per-scene product counts as cropland if over half of the labelled fine cells are cropland by majority vote.
    """
    archive = Archive(spark, data_dir)
    fine_cell_counts = (
        _compute_yearly_majority(archive)
        .withColumns(cell_to_coarse_cell())
        .groupBy("acq_year", "cx", "cy")
        .agg(
            expr("int(count(*)) AS n_cells"),
            expr(f"int(count_if(label = {SCENE_CROP_CLASS})) AS n_cropland"),
        )
    )
    is_yearly_crop = f"lc_type1 = {YEARLY_CROP_CLASS}"
    is_scene_crop = "2 * n_cropland > n_cells"
    agreement_expr = f"""CASE WHEN {is_yearly_crop} AND {is_scene_crop} THEN 'both' WHEN {is_yearly_crop} THEN 'yearly_only'
                       WHEN {is_scene_crop} THEN 'scenes_only' ELSE 'neither' END"""
    return (
        archive.table("cover_yearly")
        .filter("lc_type1 IS NOT NULL")
        .distinct()
        .withColumn("acq_year", year("map_date"))
        .join(fine_cell_counts, ["acq_year", "cx", "cy"])
        .selectExpr(
            "map_date",
            "cx",
            "cy",
            "lc_type1",
            "n_cells",
            "n_cropland",
            f"{agreement_expr} AS verdict",
        )
    )


def cropland_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mapped and cropland area per district and yearly map, assigning coarse cells by their centre."""
    archive = Archive(spark, data_dir)
    histories = cover.build_yearly_histories(archive.table("cover_yearly")).withColumn(
        "km2", coarse_cell_area_km2()
    )
    is_cropland = f"lc_type1 = {YEARLY_CROP_CLASS}"
    return (
        AreaIndex(archive.table("admin_units"), "unit_id")
        .join_places(histories, COARSE_GRID.centre_lon(), COARSE_GRID.centre_lat())
        .selectExpr("unit_id", "km2", "inline(history)")
        .groupBy("unit_id", "map_date")
        .agg(
            expr("count(*) AS n_cells"),
            expr(f"count_if({is_cropland}) AS n_cropland"),
            expr("sum(km2) AS mapped_km2"),
            expr(f"sum(IF({is_cropland}, km2, 0)) AS cropland_km2"),
        )
    )


def cover_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year class transitions of coarse cells in each region.

    `share` is the fraction of `from_class` cells that became `to_class`. Transitions never span a missing year.
    """
    study = Study.open(spark, data_dir)
    histories = cover.build_yearly_histories(study.archive.table("cover_yearly"))
    region_histories = study.regions.index.join_places(
        histories, COARSE_GRID.centre_lon(), COARSE_GRID.centre_lat()
    )
    return (
        cover.extract_yearly_transitions(region_histories, ["region"])
        .groupBy("region", "from_date", "from_class", "to_class")
        .agg(expr("count(*) AS n_cells"))
        .selectExpr(
            "*",
            "n_cells / sum(n_cells) OVER (PARTITION BY region, from_date, from_class) AS share",
        )
    )


def cropland_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group majority-vote cropland cells into fields (connected components), with size, perimeter and extent."""
    labels = cover.majority_cover(Archive(spark, data_dir).table("cover_scenes"))
    return find_connected_fields(labels.filter(f"label = {SCENE_CROP_CLASS}"))


def cover_error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-region confusion matrices for the three existing cropland maps, including zero counts."""
    return unpivot_confusion_matrices(
        _build_existing_map_error_matrices(Study.open(spark, data_dir)),
        ["region", "map_name"],
    )


def cover_accuracy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three existing cropland maps against the labelled points and flag the most accurate per region."""
    scores = with_accuracy_metrics(
        _build_existing_map_error_matrices(Study.open(spark, data_dir))
    )
    ranked = with_best_flag(scores, "region", "map_name", list(EXISTING_MAPS))
    return ranked.selectExpr(
        "region", "map_name", "n_classified AS n_points", *METRIC_COLUMNS, "is_best"
    )


def export_cover_samples(
    study: Study, folder: str, sizes: Mapping[str, int], metres: int, seed: int
) -> DataFrame:
    """Generate each region's samples, write them as CSV and return them.

    Each export's outcome is logged. A failed export does not stop the others; its error is raised after they finish.
    """
    cover_tables = study.archive.table("cover_yearly"), study.archive.table(
        "cover_scenes"
    )
    samples = stage(
        cover.generate_cropland_samples(
            *cover_tables, study.regions, sizes, grid_at_scale(metres), seed
        )
    )

    def export_region(region: str) -> None:
        output_path = cover_sample_path(folder, region)
        try:
            write_points(
                samples.filter(col("region") == region), output_path, COVER_SAMPLES
            )
        except (Py4JJavaError, PySparkException):
            log.error("export of %s to %s failed", region, output_path)
            raise
        log.info("export of %s to %s succeeded", region, output_path)

    map_concurrently(study.spark, export_region, study.regions.names)
    return samples


def cover_sample_path(folder: str, region: str) -> str:
    """Return the path where `export_cover_samples` writes a region's samples."""
    return f"{folder}/samples/{to_safe_path_segment(region)}"


def _compute_yearly_majority(archive: Archive) -> DataFrame:
    return cover.majority_cover(
        archive.table("cover_scenes").withColumn("acq_year", year("acq_ts")),
        ["acq_year"],
    )


def _build_existing_map_error_matrices(study: Study) -> DataFrame:
    """Build a confusion matrix per region and existing map, excluding points where that map has no value."""
    points = study.regions.with_season(
        study.regions.place(load_labelled_points(study.archive)).filter(
            "region IS NOT NULL"
        )
    )
    sampled = skew_join(
        _with_yearly_class(points, study),
        _sample_scene_cover(points, study),
        REGION_CELL_KEY,
        "left",
    )
    prediction_columns = [
        expr(predicate).cast("int").alias(name)
        for name, predicate in EXISTING_MAPS.items()
    ]
    predictions = sampled.unpivot(
        ["region", "target"], prediction_columns, "map_name", "classification"
    )
    groups = study.regions.table().withColumn(
        "map_name", explode(lit(list(EXISTING_MAPS)))
    )
    return compute_confusion_matrices(predictions, groups)


def _with_yearly_class(points: DataFrame, study: Study) -> DataFrame:
    """Add `lc_type1` from the map for the year in which the point's season ends."""
    join_keys = ["map_year", "cx", "cy"]
    points = points.withColumns({**cell_to_coarse_cell(), "map_year": year("end_date")})
    maps = study.archive.table("cover_yearly").withColumn("map_year", year("map_date"))
    return skew_join(
        points,
        prefilter(maps, points, join_keys).select(*join_keys, "lc_type1").distinct(),
        join_keys,
        "left",
    )


def _sample_scene_cover(points: DataFrame, study: Study) -> DataFrame:
    """Return the in-season maximum of `label` and of `crops` for each region and cell in `points`."""
    max_aggs = F.max("label").alias("label"), F.max("crops").alias("crops")
    scenes = near_cells(
        study.archive.table("cover_scenes").filter(
            study.regions.in_any_season("acq_ts")
        ),
        points,
    )
    daily_max = scenes.groupBy(*CELL_KEY, col("acq_ts").cast("date").alias("day")).agg(
        *max_aggs
    )
    region_cover = study.regions.with_season(
        daily_max.join(points.select(*REGION_CELL_KEY).distinct(), list(CELL_KEY))
    )
    return (
        region_cover.filter(in_season("day")).groupBy(*REGION_CELL_KEY).agg(*max_aggs)
    )
