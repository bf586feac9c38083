"""Scalability tests for large archives: column pruning, predicate pushdown, shuffle counts and skew handling."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from furrow.operators.collection import SceneCollection
from furrow.operators.cover import count_cropland_changes
from furrow.operators.prefilters import BITMAP_BITS, near_cells, prefilter
from furrow.operators.sizes import fits_broadcast
from furrow.operators.skew import (
    uniform_salted_join,
    lookup_join,
    with_group_aggregates,
)
from furrow.plans import composites, imagery
from furrow.sources import workspace
from furrow.sources.workspace import stage
from tests.comparison import create_df, collect_sorted_tuples
from tests.made_up import as_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scans_by(spark, awkward_dir, plan_of, monkeypatch):
    """Return a function that counts a job's scans of a table across its result and all staged intermediates."""
    captured_dfs = []
    original_write = workspace._write_scratch_table
    monkeypatch.setattr(
        workspace,
        "_write_scratch_table",
        lambda df, *args: captured_dfs.append(df) or original_write(df, *args),
    )

    def count_scans(job, table):
        captured_dfs.append(job(spark, awkward_dir))
        return sum(plan_of(df).count(f"{table}.parquet") for df in captured_dfs)

    return count_scans


@pytest.fixture
def largest_task_share(spark, without_broadcasts):
    """Yield a function that measures partition skew, with AQE disabled so partitions are not coalesced or split."""

    def get_max_partition_fraction(df):
        partition_counts = (
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        sizes = [row["count"] for row in partition_counts.collect()]
        return max(sizes) / sum(sizes)

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_max_partition_fraction
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ndvi_job_prunes_unused_bands_and_pushes_down_catalog_filters(
    spark, tiny_dir, plan_of
):
    plan = plan_of(composites.ndvi_pyramid(spark, tiny_dir))
    assert "struct<scene_id:bigint,gx:bigint,gy:bigint,b4:int,b8:int,qa60:int>" in plan
    assert "EqualTo(collection,surface)" in plan and "LessThan(cloud_pct,20.0)" in plan


@pytest.mark.parametrize(
    "job",
    [imagery.spectral_indices, composites.median_composite, composites.merged_mosaic],
)
def test_pixels_are_shuffled_once(spark, tiny_dir, plan_of, job):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", plan_of(job(spark, tiny_dir)), re.MULTILINE
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        imagery.spectral_indices,
        composites.district_ndvi_series,
        composites.region_mean_index_map,
    ],
)
def test_pixels_are_scanned_once_without_broadcasts(scans_by, without_broadcasts, job):
    assert scans_by(job, "pixel_obs") == 1


def test_highly_compressed_large_table_is_not_broadcast(spark, plan_of):
    cells = stage(
        spark.range(4_000_000).selectExpr("id div 2000 AS gx", "id % 2000 AS gy")
    )
    assert (
        sum(
            os.path.getsize(path.removeprefix("file://")) for path in cells.inputFiles()
        )
        < 2 << 20
    )
    assert not fits_broadcast(cells) and fits_broadcast(cells.filter("gx = 0"))
    assert "Broadcast" not in plan_of(
        lookup_join(cells.filter("gx = 0"), cells, ["gx", "gy"])
    )


def test_broadcast_size_estimate_includes_nested_values(spark):
    df = spark.range(1).selectExpr(
        "array(map('key', struct(repeat('x', 6000000) AS text))) AS nested",
        "NULL AS void",
    )
    assert fits_broadcast(df) and not fits_broadcast(df.union(df))


def test_prefilter_matches_keys_across_integer_types(spark):
    assert collect_sorted_tuples(
        prefilter(
            spark.range(9), create_df(spark, [(4,), (4,), (None,)], "id int"), ["id"]
        )
    ) == [(4,)]


def test_prefilter_has_low_false_positive_rate_with_many_keys(
    spark, without_broadcasts
):
    n_keys = BITMAP_BITS // 32
    filtered = prefilter(spark.range(-10_000, 10_000), spark.range(n_keys), ["id"])
    n_false_positives, n_true_positives = filtered.selectExpr(
        "count_if(id < 0)", "count_if(id >= 0)"
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < 500


@pytest.mark.parametrize(("max_blocks", "n_kept"), [(100, 100), (30, 400), (1, 1024)])
def test_near_cells_filters_with_coarser_blocks_when_max_blocks_is_exceeded(
    spark, max_blocks, n_kept
):
    cells = spark.range(-5000, 5000).selectExpr("id AS gx", "0L AS gy")
    target_cells = cells.filter("gx >= 0 AND gx < 400 AND gx % 4 = 0")
    assert near_cells(cells, target_cells, max_blocks=max_blocks).count() == n_kept


def test_uniform_salted_join_spreads_hot_key_across_partitions(
    spark, largest_task_share
):
    joined = uniform_salted_join(
        spark.range(9000).selectExpr("id", "0L AS key"),
        spark.range(5).toDF("key"),
        ["key"],
        64,
    )
    assert largest_task_share(joined) < 0.25 and joined.count() == 9000


def test_with_group_aggregates_spreads_hot_key_across_partitions(
    spark, largest_task_share
):
    df = with_group_aggregates(
        spark.range(9000).selectExpr("id", "id div 8000 AS key"),
        ["key"],
        last=F.max("id"),
    )
    assert largest_task_share(df) < 0.25
    assert collect_sorted_tuples(df.groupBy("last").count()) == [
        (7999, 8000),
        (8999, 1000),
    ]


def test_lookup_join_spreads_hot_key_across_partitions(spark, largest_task_share):
    df = spark.range(9000).selectExpr("id", "IF(id < 8000, 0, nullif(id, 8500)) AS key")
    joined = lookup_join(
        df, spark.range(8200).selectExpr("id AS key", "1 AS found"), ["key"], "left"
    )
    assert largest_task_share(joined) < 0.2
    assert collect_sorted_tuples(joined.selectExpr("count(*)", "count(found)")) == [
        (9000, 8200)
    ]


def test_lookup_join_preserves_rows_with_nondeterministic_doubles(
    spark, without_broadcasts
):
    # On a cluster, a mean's least significant bits depend on the order in which partial aggregates are merged.
    df = spark.range(500).selectExpr(
        "id AS key", "double(java_method('java.lang.Math', 'random')) AS mean"
    )
    assert lookup_join(df, spark.range(500).toDF("key"), ["key"]).count() == 500


def test_scene_join_spreads_large_scene_across_partitions(spark, largest_task_share):
    pixels = spark.range(90_000).selectExpr(
        "0L AS scene_id", "20 * (id % 300) AS gx", "id div 15 AS gy", "0 AS qa60"
    )
    scenes = spark.range(50).selectExpr(
        "id AS scene_id", "0D AS west", "0D AS south", "0.6D AS east", "2D AS north"
    )
    joined = SceneCollection.surface(pixels, scenes).pixels
    assert largest_task_share(joined) < 0.2 and joined.count() == 90_000


def test_cropland_changes_are_counted_across_chunks_with_identical_timestamps(
    spark, largest_task_share
):
    labels = spark.range(9000).selectExpr(
        "id AS scene_id",
        "TIMESTAMP_NTZ '2020-01-01' AS acq_ts",
        "0L AS gx",
        "0L AS gy",
        "int(3 + id % 3) AS label",
    )
    assert collect_sorted_tuples(count_cropland_changes(labels).drop("last_ts")) == [
        (0, 0, 9000, 5, 3000, 3000)
    ]
