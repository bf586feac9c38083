"""Jobs that query the scene catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode

from furrow.functions.periods import Intervals, month_start
from furrow.operators.scenes import (
    filter_by_collection,
    assign_intervals,
    select_least_cloudy,
)
from furrow.plans.study import Study, load_clear_scenes
from furrow.settings import GAP_DAYS, INTERVAL_DAYS, MAX_CLOUD_PCT
from furrow.sources.archive import Archive


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each image collection by month: scene and tile counts, cloud cover and the earliest scene."""
    scenes = (
        Archive(spark, data_dir)
        .table("scenes")
        .withColumn("month_start", month_start("acq_ts"))
    )
    return scenes.groupBy("collection", "month_start").agg(
        expr("count(*) AS n_scenes"),
        expr("count(DISTINCT tile_id) AS n_tiles"),
        expr(f"count_if(cloud_pct < {MAX_CLOUD_PCT}) AS n_low_cloud"),
        expr("count_if(cloud_pct IS NULL) AS n_cloud_unknown"),
        expr("avg(cloud_pct) AS mean_cloud_pct"),
        expr("min_by(scene_id, struct(acq_ts, scene_id)) AS first_scene_id"),
    )


def scene_property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each collection's free-form properties with their distinct scene and value counts.

    `in_first_scene` indicates whether the property appears in the collection's earliest scene.
    """
    scenes = Archive(spark, data_dir).table("scenes")
    properties = scenes.selectExpr("collection", "scene_id", "inline(props)").filter(
        "name IS NOT NULL"
    )
    property_counts = properties.groupBy("collection", "name").agg(
        expr("count(DISTINCT scene_id) AS n_scenes"),
        expr("count(DISTINCT value) AS n_values"),
    )
    first_scenes = scenes.groupBy("collection").agg(
        expr("min_by(props.name, struct(acq_ts, scene_id)) AS names")
    )
    return property_counts.join(first_scenes, "collection").selectExpr(
        *property_counts.columns,
        "coalesce(array_contains(names, name), false) AS in_first_scene",
    )


def region_scenes(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Find each region's usable scenes: the low-cloud surface scenes that intersect it during its season."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    scenes = study.regions.join_scenes(
        load_clear_scenes(study.archive).drop("ingest_ts")
    )
    return scenes.select("region", "scene_id", "tile_id", "acq_ts", "cloud_pct")


def least_cloudy_scenes(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    interval_days: int = INTERVAL_DAYS,
) -> DataFrame:
    """Rank the least cloudy surface scenes per region and interval, without applying a cloud cover threshold."""
    study = Study.open(spark, data_dir)
    surface_scenes = filter_by_collection(
        study.archive.table("scenes"), "surface"
    ).drop("tile_id", "ingest_ts")
    candidates = assign_intervals(
        study.regions.join_scenes(surface_scenes), Intervals(interval_days)
    )
    ranked = select_least_cloudy(candidates, ["region", "interval_start"], limit)
    return ranked.select(
        "region", "interval_start", "cloud_rank", "scene_id", "acq_ts", "cloud_pct"
    )


def interval_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_days: int = INTERVAL_DAYS,
    gap_days: int = GAP_DAYS,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """List each region's intervals, counting the usable scenes in each and those skipped in the gap after it."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    intervals = Intervals(interval_days, gap_days)
    counts = (
        study.regions.join_scenes(
            load_clear_scenes(study.archive).drop("tile_id", "ingest_ts", "cloud_pct")
        )
        .withColumns(
            {
                "interval_start": intervals.start_for_scene(),
                "is_used": intervals.covers_scene(),
            }
        )
        .groupBy("region", "interval_start")
        .agg(
            expr("count_if(is_used) AS n_scenes"),
            expr("count_if(NOT is_used) AS n_skipped"),
        )
    )
    calendar = (
        study.regions.with_season(study.regions.table())
        .select(
            "region",
            "end_date",
            posexplode(intervals.starts()).alias("interval_no", "interval_start"),
        )
        .withColumn("interval_end", intervals.end())
    )
    return (
        calendar.join(counts, ["region", "interval_start"], "left")
        .select(
            "region",
            "interval_no",
            "interval_start",
            "interval_end",
            "n_scenes",
            "n_skipped",
        )
        .fillna(0)
    )
