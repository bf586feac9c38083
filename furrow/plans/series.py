"""Time series jobs over a season's interval composites.

Each job computes the composites it needs, unless `composites_dir` points to a `region_interval_composites` output table
built with the default intervals. Precomputed composites keep the cloud cover threshold they were built with.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.functions.grid import REGION_CELL_KEY
from furrow.functions.periods import Intervals
from furrow.operators.composites import unpivot_layers
from furrow.operators.quantiles import compute_weighted_medians
from furrow.operators.series import forward_fill, compute_growth_cycles, with_series
from furrow.plans.intervals import surface_composites
from furrow.plans.study import Study
from furrow.settings import INDICES, LAYERS, MAX_CLOUD_PCT
from furrow.sources.workspace import stage


def point_index_series(
    spark: SparkSession,
    data_dir: str,
    *,
    composites_dir: str | None = None,
    max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Build per-interval NDVI, NDWI and EVI time series for each labelled point in a region, leaving gaps null."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    points = study.place(study.archive.table("label_points").distinct()).filter(
        "region IS NOT NULL"
    )
    composites = surface_composites(study, INDICES, composites_dir, points)
    series = with_series(
        study.regions.with_season(points), composites, INDICES, Intervals()
    )
    return series.select("id", "region", "target", *INDICES)


def class_signatures(
    spark: SparkSession,
    data_dir: str,
    *,
    composites_dir: str | None = None,
    max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Compute per-class spectral signatures: each layer's mean, min, max and exact median at the labelled points.

    Returns one row per region, interval, class and layer. Points in the same cell are counted individually.
    """
    study = Study.open(spark, data_dir, max_cloud_pct)
    points = study.labelled_points
    group_cols = ["region", "interval_start", "target", "layer"]
    composites = surface_composites(study, LAYERS, composites_dir, points)
    weights = points.groupBy(*REGION_CELL_KEY, "target").agg(expr("count(*) AS weight"))
    sampled = stage(
        composites.join(weights, list(REGION_CELL_KEY)).drop("gx", "gy", "n_obs")
    )
    layer_values = unpivot_layers(
        sampled, LAYERS, ["region", "interval_start", "target", "weight"]
    )
    stats = layer_values.groupBy(*group_cols).agg(
        expr("sum(weight) AS n_points"),
        expr("sum(value * weight) / sum(weight) AS mean_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    return stats.join(
        compute_weighted_medians(layer_values, group_cols), group_cols
    ).selectExpr(
        *group_cols,
        "n_points",
        "mean_value",
        "min_value",
        "median AS median_value",
        "max_value"
    )


def ndvi_phenology(
    spark: SparkSession,
    data_dir: str,
    *,
    composites_dir: str | None = None,
    max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Compute seasonal phenology metrics for each cell: peak and minimum NDVI, peak date and maximum slope."""
    return compute_growth_cycles(
        _get_non_null_ndvi(Study.open(spark, data_dir, max_cloud_pct), composites_dir),
        "ndvi",
    )


def running_mosaic(
    spark: SparkSession,
    data_dir: str,
    *,
    composites_dir: str | None = None,
    max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Build the NDVI mosaic as of each interval, forward-filling cloud gaps with the cell's last clear value."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    return forward_fill(
        study.regions.with_season(_get_non_null_ndvi(study, composites_dir)),
        "ndvi",
        Intervals(),
    )


def _get_non_null_ndvi(study: Study, composites_dir: str | None) -> DataFrame:
    return surface_composites(study, ["ndvi"], composites_dir).filter(
        "ndvi IS NOT NULL"
    )
