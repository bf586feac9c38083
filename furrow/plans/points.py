"""Jobs that ingest, merge, sample and split labelled points."""

import logging

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.points import compute_class_shares, merge_points
from furrow.operators.sampling import sample_per_stratum, with_split
from furrow.plans.study import load_labelled_points
from furrow.settings import BALANCE_THRESHOLD, POINTS_PER_CLASS, TRAIN_SHARE
from furrow.sources.archive import Archive
from furrow.sources.point_files import (
    LABELLED_POINTS,
    parse_lines,
    read_lines,
    read_points,
    write_points,
)
from furrow.sources.tables import store
from furrow.sources.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)

_MAX_LOGGED_CLASSES = 20


def points_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    points_csv: str | None = None,
) -> DataFrame:
    """Parse CSV lines into the typed `points` table and write invalid lines to `quarantine`.

    Reads from the `points_csv` files if given, otherwise from the `point_lines` table. Returns one row per non-header
    line, with its parse status.
    """
    folder = resolve_output_folder(spark, out_dir)
    parsed = parse_lines(
        read_lines(spark, points_csv)
        if points_csv
        else Archive(spark, data_dir).table("point_lines")
    )
    valid_df = store(parsed.filter("status = 'ok'").drop("line"), f"{folder}/points")
    invalid_df = store(
        parsed.filter("status != 'ok'").drop("id", "lat", "lon", "target"),
        f"{folder}/quarantine",
    )
    return valid_df.unionByName(invalid_df.drop("line"), allowMissingColumns=True)


def training_points_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the labelled points with the exported land-cover samples into the CSV folder `training_points`.

    No rows are dropped or modified. The class balance is logged and written to the `class_balance` table.
    """
    folder = resolve_output_folder(spark, out_dir)
    write_training_points(_load_merged_points(Archive(spark, data_dir)), folder)
    return read_training_points(spark, folder)


def class_balance(
    spark: SparkSession, data_dir: str, *, threshold: float = BALANCE_THRESHOLD
) -> DataFrame:
    """Count the merged training points per class, and flag imbalance if any class's share is below `threshold`."""
    return compute_class_shares(
        _load_merged_points(Archive(spark, data_dir)), threshold=threshold
    )


def sample_by_class(
    spark: SparkSession, data_dir: str, *, size: int = POINTS_PER_CLASS, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of up to `size` points per class (cropland and other) and log its size."""
    sample = stage(balanced_sample(Archive(spark, data_dir), size, seed))
    log.info("the sample holds %d points", sample.count())
    return sample


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Split labelled points into train and test sets by a pseudorandom value derived only from the id and seed."""
    points = (
        Archive(spark, data_dir).table("label_points").select("id", "target").distinct()
    )
    return with_split(points, ["id"], train_share, seed)


def balanced_sample(archive: Archive, size: int, seed: int = 0) -> DataFrame:
    """Sample up to `size` distinct labelled points from each of the two classes."""
    return sample_per_stratum(
        load_labelled_points(archive), ["target"], ["id"], size, seed
    )


def write_training_points(points: DataFrame, folder: str) -> None:
    """Write the CSV folder `training_points` and the `class_balance` table to `folder`, and log the class balance."""
    write_points(points, f"{folder}/training_points", LABELLED_POINTS)
    class_shares = store(compute_class_shares(points), f"{folder}/class_balance")
    top_classes = class_shares.orderBy("n_points", ascending=False).take(
        _MAX_LOGGED_CLASSES
    )
    for row in top_classes:
        log.info(
            "target %d: %d points, a share of %.3f", row.target, row.n_points, row.share
        )
    if any(row.is_unbalanced for row in top_classes):
        log.warning(
            "the training points are unbalanced: a class has a share below %s",
            BALANCE_THRESHOLD,
        )


def read_training_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the points that `write_training_points` wrote to `folder`."""
    return read_points(spark, f"{folder}/training_points", LABELLED_POINTS)


def _load_merged_points(archive: Archive) -> DataFrame:
    return merge_points(archive.table("label_points"), archive.table("extra_samples"))
