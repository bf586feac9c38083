"""Streaming jobs that process surface pixels incrementally.

Each call processes the files added since the last call with the same `out_dir`. The catalog is a static
table: a scene must be listed before its pixels arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from furrow.functions.grid import CELL_KEY, cell_to_zone
from furrow.functions.periods import Intervals, month_start
from furrow.functions.spectral import SURFACE_DEFINITIONS
from furrow.operators.collection import SceneCollection
from furrow.operators.composites import latest_observation
from furrow.operators.prefilters import prefilter
from furrow.operators.scenes import assign_intervals
from furrow.plans.study import Study, load_clear_scenes
from furrow.settings import LAYERS, ZONE_DEGREES
from furrow.sources.archive import Archive
from furrow.sources.schemas import double_columns_ddl
from furrow.sources.tables import Table, build_partition_filter
from furrow.sources.workspace import resolve_output_folder, stage
from furrow.streaming.batches import (
    FILES_PER_BATCH,
    DeduplicatedTable,
    process_available,
)

_OBSERVATION_KEY = ["scene_id", *CELL_KEY]
_OBSERVATION_SCHEMA = "scene_id bigint, gx bigint, gy bigint"
_COLLECTION_SCHEMA = f"{_OBSERVATION_SCHEMA}, acq_ts timestamp_ntz, {double_columns_ddl(LAYERS)}, acq_month date"
_MOSAIC_SCHEMA = "gx bigint, gy bigint, scene_id bigint, acq_ts timestamp_ntz, ndvi double, zone string"
_TILE_INTERVAL_KEY = ["region", "tile_id", "interval_start"]
_TILE_INTERVAL_SCHEMA = "region string, tile_id bigint, interval_start date"
_VALUE_SCHEMA = f"{_TILE_INTERVAL_SCHEMA}, {_OBSERVATION_SCHEMA}, ndvi double"
_SUBTOTAL_SCHEMA = f"{_TILE_INTERVAL_SCHEMA}, n_obs bigint, sum_ndvi double, max_ndvi double, batch_id bigint"
_NDVI_STATS_SCHEMA = (
    f"{_TILE_INTERVAL_SCHEMA}, n_obs bigint, mean_ndvi double, max_ndvi double"
)


def stream_pixel_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest masked, scaled pixels and their spectral indices into `collection`, exactly once per observation.

    Return per-scene summary statistics for the stored observations.
    """
    archive = Archive(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/collection"
    collection_table = DeduplicatedTable(
        spark, path, _COLLECTION_SCHEMA, _OBSERVATION_KEY, "acq_month"
    )

    def add_observations(pixels_df: DataFrame, batch_id: int) -> None:
        observations_df = SceneCollection.surface(
            pixels_df, load_clear_scenes(archive)
        ).distinct_observations(["acq_ts"])
        collection_table.add(
            observations_df.withColumn("acq_month", month_start("acq_ts")), batch_id
        )

    process_available(
        archive.stream("pixel_obs", files_per_batch),
        add_observations,
        f"{path}.checkpoint",
    )
    agg_exprs = [
        "count(*) AS n_obs",
        "count(ndvi) AS n_ndvi",
        "avg(ndvi) AS mean_ndvi",
        "max(evi) AS max_evi",
    ]
    return collection_table.read().groupBy("scene_id").agg(*map(expr, agg_exprs))


def stream_latest_mosaic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each cell's latest clear NDVI into `latest_mosaic`. An older scene never overwrites a newer one."""
    archive = Archive(spark, data_dir)
    mosaic_table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/latest_mosaic",
        _MOSAIC_SCHEMA,
        ["zone"],
    )

    def upsert_newer_cells(pixels_df: DataFrame, batch_id: int) -> None:
        incoming = SceneCollection.surface(pixels_df, load_clear_scenes(archive)).known(
            "ndvi"
        )
        latest_df = latest_observation(incoming).withColumn(
            "zone", cell_to_zone(ZONE_DEGREES)
        )
        if mosaic_table.exists():
            mosaic_table.recover()
            latest_df = stage(latest_df)
            existing_df = mosaic_table.read().filter(
                build_partition_filter(latest_df, ["zone"])
            )
            existing_versions_df = existing_df.selectExpr(
                *CELL_KEY, "struct(acq_ts, scene_id) AS shown"
            )
            joined_df = latest_df.join(
                existing_versions_df.hint("merge"), list(CELL_KEY), "left"
            )
            latest_df = joined_df.filter(
                "shown IS NULL OR struct(acq_ts, scene_id) > shown"
            ).drop("shown")
        mosaic_table.upsert(latest_df, CELL_KEY)

    process_available(
        _read_ndvi_pixel_stream(archive, files_per_batch),
        upsert_newer_cells,
        f"{mosaic_table.path}.checkpoint",
    )
    return mosaic_table.read().drop("zone")


def stream_interval_ndvi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the NDVI count, mean and maximum per region, tile and interval into the `interval_ndvi` table.

    Each batch stores subtotals for its new observations, so late pixels update their interval's statistics
    without re-aggregating earlier pixels.
    """
    study = Study.open(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/interval_ndvi"
    scenes_df = assign_intervals(study.usable_scenes, Intervals())
    values_table = DeduplicatedTable(
        spark,
        f"{path}.values",
        _VALUE_SCHEMA,
        [*_OBSERVATION_KEY, "region"],
        "interval_start",
    )
    subtotals_table = Table(spark, f"{path}.subtotals", _SUBTOTAL_SCHEMA, ["batch_id"])
    stats_table = Table(spark, path, _NDVI_STATS_SCHEMA, ["region"])

    def update_stats(pixels_df: DataFrame, batch_id: int) -> None:
        values_table.add(
            SceneCollection.surface(pixels_df, scenes_df)
            .known("ndvi")
            .distinct_observations(_TILE_INTERVAL_KEY),
            batch_id,
        )
        batch_partition = subtotals_table.partition(str(batch_id))
        batch_partition.replace(
            _compute_ndvi_subtotals(values_table.added_by(batch_id))
        )
        stats_table.upsert(
            _merge_ndvi_subtotals(
                prefilter(
                    subtotals_table.read(), batch_partition.read(), _TILE_INTERVAL_KEY
                )
            ),
            _TILE_INTERVAL_KEY,
        )

    process_available(
        _read_ndvi_pixel_stream(study.archive, files_per_batch),
        update_stats,
        f"{path}.checkpoint",
    )
    return stats_table.read()


def _read_ndvi_pixel_stream(archive: Archive, files_per_batch: int) -> DataFrame:
    """Stream only the columns needed for NDVI, since Spark cannot prune columns through `foreachBatch`."""
    pixels_df = archive.stream("pixel_obs", files_per_batch)
    return pixels_df.select(
        *_OBSERVATION_KEY, "qa60", *SURFACE_DEFINITIONS["ndvi"].bands
    )


def _compute_ndvi_subtotals(observations_df: DataFrame) -> DataFrame:
    return observations_df.groupBy(*_TILE_INTERVAL_KEY).agg(
        count("*").alias("n_obs"),
        F.sum("ndvi").alias("sum_ndvi"),
        F.max("ndvi").alias("max_ndvi"),
    )


def _merge_ndvi_subtotals(subtotals_df: DataFrame) -> DataFrame:
    return subtotals_df.groupBy(*_TILE_INTERVAL_KEY).agg(
        F.sum("n_obs").alias("n_obs"),
        (F.sum("sum_ndvi") / F.sum("n_obs")).alias("mean_ndvi"),
        F.max("max_ndvi").alias("max_ndvi"),
    )
