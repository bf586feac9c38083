"""Jobs that aggregate surface scenes into composite images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from furrow.functions.grid import CELL_GRID
from furrow.functions.periods import month_start
from furrow.operators import composites
from furrow.operators.chips import pack_chips
from furrow.operators.collection import SceneCollection
from furrow.operators.neighbourhoods import build_pyramid, compute_window_statistics
from furrow.operators.polygons import AreaIndex
from furrow.plans.study import Study, load_clear_scenes, load_surface_archive
from furrow.settings import MAX_CLOUD_PCT, PATCH_RADIUS
from furrow.sources.archive import Archive
from furrow.sources.tables import store
from furrow.sources.workspace import resolve_output_folder


def max_composite(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Compute each layer's per-cell maximum over the surface archive. The maxima may come from different scenes."""
    return composites.maximum_with_count(
        load_surface_archive(Archive(spark, data_dir, max_cloud_pct))
    )


def mean_composite(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Compute each layer's per-cell mean over the surface archive."""
    return composites.mean(
        load_surface_archive(Archive(spark, data_dir, max_cloud_pct))
    )


def median_composite(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Build an exact median composite of the surface archive for each calendar year."""
    yearly = _get_archive_with_periods(
        Archive(spark, data_dir, max_cloud_pct), acq_year=year("acq_ts")
    )
    return composites.median(yearly, ["acq_year"])


def approx_median_composite(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Build a median composite across all years, with bounded memory per cell regardless of observation count.

    A 1% rank error would be acceptable here, but the histogram search that bounds memory is exact. A cell's value
    therefore never depends on its neighbours' observation counts, and the image has no seams.
    """
    return composites.median(
        load_surface_archive(Archive(spark, data_dir, max_cloud_pct))
    )


def merged_mosaic(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Merge all regions' observations into one mosaic, using each layer's latest unmasked value per cell."""
    return composites.mosaic(
        Study.open(spark, data_dir, max_cloud_pct).merged_collection()
    )


def region_mean_index_map(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Compute per-cell mean NDVI and NDWI over each region's season, clipped to the region."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    return study.regions.clip(
        composites.mean(study.collection().select(["ndvi", "ndwi"]), ["region"])
    )


def composite_chip_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    chip_size: int = 32,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Pack the maximum NDVI composite into square chips for raster tools and write them to the `ndvi_chips` table."""
    chips = pack_chips(
        _build_max_ndvi_composite(Archive(spark, data_dir, max_cloud_pct)),
        "ndvi",
        chip_size,
    )
    return store(chips, f"{resolve_output_folder(spark, out_dir)}/ndvi_chips")


def neighbourhood_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: int = PATCH_RADIUS,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Compute statistics over a square window around each cell of the maximum NDVI composite, skipping nodata cells."""
    return compute_window_statistics(
        _build_max_ndvi_composite(Archive(spark, data_dir, max_cloud_pct)),
        "ndvi",
        radius,
    )


def ndvi_pyramid(
    spark: SparkSession,
    data_dir: str,
    *,
    top_level: int = 10,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Downsample the mean NDVI composite into a pyramid of zoom levels, weighting all cells equally."""
    collection = load_surface_archive(Archive(spark, data_dir, max_cloud_pct))
    return build_pyramid(composites.mean(collection.known("ndvi")), "ndvi", top_level)


def district_ndvi_series(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Compute monthly mean NDVI per district, weighting cells equally regardless of observation count."""
    archive = Archive(spark, data_dir, max_cloud_pct)
    monthly = composites.mean(
        _get_archive_with_periods(archive, month_start=month_start("acq_ts")).known(
            "ndvi"
        ),
        ["month_start"],
    )
    districts = AreaIndex(archive.table("admin_units"), "unit_id")
    return (
        districts.join_places(monthly, CELL_GRID.centre_lon(), CELL_GRID.centre_lat())
        .groupBy("unit_id", "month_start")
        .agg(
            expr("count(*) AS n_cells"),
            expr("sum(n_obs) AS n_obs"),
            expr("avg(ndvi) AS mean_ndvi"),
        )
    )


def _get_archive_with_periods(archive: Archive, **periods: Column) -> SceneCollection:
    """Return the full surface archive with `periods` added as scene columns."""
    return SceneCollection.surface(
        archive.table("pixel_obs"), load_clear_scenes(archive).withColumns(periods)
    )


def _build_max_ndvi_composite(archive: Archive) -> DataFrame:
    return composites.maximum(load_surface_archive(archive).known("ndvi"))
