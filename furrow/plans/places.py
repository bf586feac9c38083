"""Spatial jobs for region outlines, point-in-polygon joins and raster sampling at points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrow.functions.grid import CELL_KEY, has_valid_coordinates
from furrow.operators.composites import first_observation
from furrow.operators.points import sample_terrain, with_cell
from furrow.operators.polygons import AreaIndex, dissolve
from furrow.operators.skew import lookup_join, skew_join
from furrow.plans.study import Study, load_request_points, load_surface_archive
from furrow.settings import MAX_CLOUD_PCT
from furrow.sources.archive import Archive
from furrow.sources.workspace import stage


def region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each region's districts into boundary edges, including holes and islands."""
    return dissolve(Study.open(spark, data_dir).regions.units(), "region")


def points_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled point to every containing district in any country. Points in disputed areas match several."""
    archive = Archive(spark, data_dir)
    units = archive.table("admin_units")
    points = (
        archive.table("label_points")
        .filter(has_valid_coordinates())
        .drop("target")
        .distinct()
    )
    matched_points = AreaIndex(units, "unit_id").join_places(
        points, col("lon"), col("lat")
    )
    enriched_points = lookup_join(
        matched_points.select("id", "unit_id"), units.drop("rings"), ["unit_id"]
    )
    return enriched_points.select(
        "id", "unit_id", "adm0_name", "adm1_name", "adm2_name"
    )


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request point to the first region that contains it. Unmatched points are kept with a null region."""
    study = Study.open(spark, data_dir)
    assigned_points = study.regions.assign(load_request_points(study.archive))
    return assigned_points.select(
        "id", has_valid_coordinates().alias("is_located"), "n_regions", "region"
    )


def first_scene_values(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Return the archive's earliest cloud-free observation at each labelled point, or nulls if there is none."""
    archive = Archive(spark, data_dir, max_cloud_pct)
    points = stage(
        with_cell(archive.table("label_points")).select("id", *CELL_KEY).distinct()
    )
    earliest_observations = first_observation(
        load_surface_archive(archive).under(points)
    )
    return skew_join(points, earliest_observations, CELL_KEY, "left").drop(*CELL_KEY)


def point_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the elevation at each labelled point. Points on nodata cells or outside the raster are dropped."""
    archive = Archive(spark, data_dir)
    sampled = sample_terrain(
        archive.table("label_points").distinct(), archive.table("terrain")
    )
    return sampled.select("id", "target", "ex", "ey", "elevation")
