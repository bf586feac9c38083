"""Streaming job that tracks cropland changes from per-scene land cover."""

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.grid import CELL_KEY, cell_to_zone
from furrow.operators.cover import count_cropland_changes
from furrow.operators.prefilters import near_cells
from furrow.settings import ZONE_DEGREES
from furrow.sources.archive import Archive
from furrow.sources.tables import Table
from furrow.sources.workspace import resolve_output_folder
from furrow.streaming.batches import (
    FILES_PER_BATCH,
    DeduplicatedTable,
    process_available,
)

_HISTORY_SCHEMA = "scene_id bigint, acq_ts timestamp_ntz, gx bigint, gy bigint, label int, zone string"
_CHANGES_SCHEMA = "gx bigint, gy bigint, n_obs bigint, label int, last_ts timestamp_ntz, n_gains bigint, n_losses bigint, zone string"


def stream_cover_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each cell's latest label and its cropland gain and loss counts into the `cover_changes` table.

    A late row can fall anywhere in a cell's history, so the full history is stored and the cells affected by a batch
    are recomputed. Each call processes the files added since the last call with the same `out_dir`.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/cover_changes"
    zone = cell_to_zone(ZONE_DEGREES)
    history_table = DeduplicatedTable(
        spark, f"{path}.history", _HISTORY_SCHEMA, ["scene_id", *CELL_KEY], "zone"
    )
    changes_table = Table(spark, path, _CHANGES_SCHEMA, ["zone"])

    def recompute_affected_cells(batch_df: DataFrame, batch_id: int) -> None:
        history_table.add(batch_df.distinct().withColumn("zone", zone), batch_id)
        history_df = history_table.changed_by(batch_id, near_cells)
        changes_table.upsert(
            count_cropland_changes(history_df).withColumn("zone", zone), CELL_KEY
        )

    labels_df = (
        Archive(spark, data_dir)
        .stream("cover_scenes", files_per_batch)
        .filter("label IS NOT NULL")
    )
    process_available(
        labels_df.drop("crops"), recompute_affected_cells, f"{path}.checkpoint"
    )
    return changes_table.read().drop("zone")
