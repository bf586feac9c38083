"""Jobs that preprocess and profile pixel-level observations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from furrow.functions.periods import month_start
from furrow.operators.chips import deduplicate_chips, evaluate_formulas, unpack_chips
from furrow.operators.inspection import (
    estimate_coverage,
    compute_band_statistics,
    count_cloud_states,
)
from furrow.operators.quantiles import estimate_percentiles
from furrow.plans.study import Study, load_surface_archive
from furrow.settings import (
    BANDS,
    INDICES,
    LAYERS,
    MAX_CLOUD_PCT,
    RAW_BANDS,
    STORED_BANDS,
)
from furrow.sources.archive import Archive
from furrow.sources.tables import store
from furrow.sources.workspace import resolve_output_folder

# Enhanced vegetation index (EVI) and normalized difference water index (NDWI), computed on unscaled digital numbers.
DEFAULT_FORMULAS = MappingProxyType(
    {
        "evi": "2.5 * ((B8 - B4) / (B8 + 6 * B4 - 7.5 * B2 + 1))",
        "ndwi": "(B8 - B11) / (B8 + B11)",
    }
)
PERCENTILES = (2, 25, 50, 75, 98)


def spectral_indices(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Mask clouds, scale to reflectance and add NDVI, NDWI and EVI for the entire surface archive."""
    return load_surface_archive(
        Archive(spark, data_dir, max_cloud_pct)
    ).distinct_observations(["acq_ts"])


def region_collections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    indices: Sequence[str] = INDICES,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Write each region's cloud-free, in-season observations to the `collections` table, partitioned by region.

    Scenes are not clipped, and a scene shared by two regions is written to both partitions. Omit an index from
    `indices` to exclude it from the output.
    """
    collection = (
        Study.open(spark, data_dir, max_cloud_pct)
        .collection()
        .select([*BANDS, *indices])
    )
    observations = collection.distinct_observations(["region", "acq_ts"])
    output_df = observations.select(
        "region", "scene_id", "gx", "gy", "acq_ts", *collection.layers
    )
    return store(
        output_df, f"{resolve_output_folder(spark, out_dir)}/collections", ["region"]
    )


def chips_to_pixels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the raw image chips into the `raw_pixels` table, with one row per scene and cell."""
    pixels = unpack_chips(
        deduplicate_chips(Archive(spark, data_dir).table("raw_chips")), RAW_BANDS
    )
    return store(pixels, f"{resolve_output_folder(spark, out_dir)}/raw_pixels")


def band_expression(
    spark: SparkSession,
    data_dir: str,
    *,
    formulas: Mapping[str, str] = DEFAULT_FORMULAS,
) -> DataFrame:
    """Evaluate named band formulas for every raw pixel, preserving the chip layout."""
    return evaluate_formulas(
        deduplicate_chips(Archive(spark, data_dir).table("raw_chips")),
        formulas,
        RAW_BANDS,
    )


def band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value count, masked count, min, max and mean for each stored band of the surface and raw collections."""
    archive = Archive(spark, data_dir)
    surface_pixels = archive.table("pixel_obs").drop("tile_id", "qa60").distinct()
    raw_pixels = unpack_chips(deduplicate_chips(archive.table("raw_chips")), RAW_BANDS)
    profiles = [
        compute_band_statistics(pixels, bands).select(
            lit(collection).alias("collection"), "*"
        )
        for collection, pixels, bands in [
            ("surface", surface_pixels, STORED_BANDS),
            ("raw", raw_pixels, RAW_BANDS),
        ]
    ]
    return reduce(DataFrame.unionByName, profiles)


def scene_cloud_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each surface scene's pixels by cloud mask state.

    `status` is 'no_pixels' for a catalog row without pixels, 'unlisted' for pixels without a catalog row, else 'ok'.
    """
    archive = Archive(spark, data_dir)
    catalog_scenes = archive.table("scenes").filter("collection = 'surface'")
    cloud_counts = count_cloud_states(archive.table("pixel_obs"))
    count_columns = cloud_counts.drop("scene_id").columns
    status = (
        when(isnull("collection"), "unlisted")
        .when(isnull("n_pixels"), "no_pixels")
        .otherwise("ok")
    )
    return (
        catalog_scenes.join(cloud_counts, "scene_id", "full")
        .select("scene_id", status.alias("status"), "cloud_pct", *count_columns)
        .fillna(0, count_columns)
    )


def approx_band_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = PERCENTILES,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Estimate layer percentiles per region, within 0.1% rank error, for region comparison and contrast stretching."""
    observations = (
        Study.open(spark, data_dir, max_cloud_pct)
        .collection()
        .distinct_observations(["region"])
    )
    return estimate_percentiles(observations, LAYERS, ["region"], percentiles)


def approx_monthly_coverage(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct cells with a cloud-free observation."""
    pixels = load_surface_archive(Archive(spark, data_dir, max_cloud_pct)).pixels
    return estimate_coverage(
        pixels.withColumn("month_start", month_start("acq_ts")), "month_start"
    )
