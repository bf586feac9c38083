"""Tests that deduplication uses bounded memory per task."""

import re

from pyspark.sql.functions import spark_partition_id

from furrow.operators import copies, sizes
from furrow.operators.collection import SceneCollection
from furrow.plans import imagery
from furrow.sources.files import estimate_stored_bytes
from furrow.sources.tables import store
from tests.comparison import collect_sorted_tuples


def get_operator_before_pixel_shuffle(df, capsys):
    df.explain()
    return re.search(
        r"Exchange hashpartitioning\([^\n]*\bgx#.*\n\W*(\w+)", capsys.readouterr().out
    )[1]


def uses_shuffled_hash_join_on_scenes(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    return (
        bool(re.search(r"ShuffledHashJoin \[scene_id.*BuildRight", plan))
        and "Sort [scene_id" not in plan
    )


def test_dedup_partition_count_scales_with_file_size(spark, tmp_path, monkeypatch):
    df = store(spark.range(5000), str(tmp_path / "a b%"))
    monkeypatch.setattr(
        copies, "STORED_BYTES_PER_TASK", estimate_stored_bytes(df) // 20
    )
    assert (
        copies.deduplicate_rows(df, ["id"])
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 20
    )


def test_partial_dedup_reduces_duplicates_before_shuffle(spark):
    df = spark.range(0, 100_000, 1, 4).selectExpr(
        "greatest(id, 99998) AS id", "int(NULL) AS value"
    )
    assert copies.repartition_with_partial_dedup(df, ["id"]).count() < 50
    assert collect_sorted_tuples(copies.deduplicate_rows(df, ["id"])) == [
        (99_998, None),
        (99_999, None),
    ]


def test_region_collections_avoid_hash_aggregate_before_shuffle(
    spark, awkward_dir, capsys, monkeypatch
):
    monkeypatch.setattr(imagery, "store", lambda df, *_: df)
    assert (
        get_operator_before_pixel_shuffle(
            imagery.region_collections(spark, awkward_dir), capsys
        )
        == "MapInArrow"
    )


def test_percentiles_avoid_hash_aggregate_before_shuffle(spark, awkward_dir, capsys):
    assert (
        get_operator_before_pixel_shuffle(
            imagery.approx_band_percentiles(spark, awkward_dir), capsys
        )
        == "MapInArrow"
    )


def test_spectral_indices_avoid_hash_aggregate_before_shuffle(
    spark, awkward_dir, capsys
):
    assert (
        get_operator_before_pixel_shuffle(
            imagery.spectral_indices(spark, awkward_dir), capsys
        )
        == "MapInArrow"
    )


def test_percentiles_use_shuffled_hash_join_for_large_catalog(
    spark, awkward_dir, capsys, without_broadcasts
):
    assert uses_shuffled_hash_join_on_scenes(
        imagery.approx_band_percentiles(spark, awkward_dir), capsys
    )


def test_spectral_indices_use_shuffled_hash_join_for_large_catalog(
    spark, awkward_dir, capsys, without_broadcasts
):
    assert uses_shuffled_hash_join_on_scenes(
        imagery.spectral_indices(spark, awkward_dir), capsys
    )


def test_join_partition_count_scales_with_catalog_size(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(sizes, "HASHED_BYTES_PER_TASK", 10_000)
    pixels = spark.range(3000).selectExpr(
        "id % 1500 AS scene_id", "id div 1500 AS gx", "id % 3 AS gy", "0 AS qa60"
    )
    footprint = ["0D AS west", "0D AS south", "0.001D AS east", "0.001D AS north"]
    scenes = spark.range(1000).selectExpr("id AS scene_id", *footprint)
    joined = SceneCollection.surface(pixels, scenes).pixels
    assert joined.select(spark_partition_id()).distinct().count() >= 20
    assert collect_sorted_tuples(
        joined.select(*pixels.columns)
    ) == collect_sorted_tuples(pixels.filter("scene_id < 1000"))
