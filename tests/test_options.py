"""Tests for jobs run with non-default options."""

import itertools
import re
from collections import Counter, defaultdict
from datetime import date
from inspect import signature

import numpy as np
import pytest

from furrow.functions.grid import grid_at_scale
from furrow.plans.catalog import region_scenes
from furrow.plans.imagery import spectral_indices
from furrow.plans.imagery_sql import REGION_COLLECTIONS_SQL
from furrow.plans.landcover import landcover_sample_export
from furrow.plans.mapping_run import merged_points_submission
from furrow.plans.merged_models import merged_cart_map
from tests.comparison import run_sql
from tests.made_up import generate_edge_case_tables, write_input_tables


def with_cloud_limit(sql, max_cloud_pct):
    assert "cloud_pct < 20" in sql
    return sql.replace("cloud_pct < 20", f"cloud_pct < {max_cloud_pct}")


@pytest.fixture(scope="module")
def seasonal_medians(awkward_dir):
    observations = run_sql(REGION_COLLECTIONS_SQL, awkward_dir).to_pandas()
    return observations.groupby(["region", "gx", "gy"])[["b8", "ndvi"]].median()


def test_max_cloud_pct_filters_scenes(spark, awkward_dir):
    cloud_pct_by_scene = {
        scene[0]: scene[5] for scene in generate_edge_case_tables()["scenes"]
    }
    assert {
        row.cloud_pct
        for row in region_scenes(spark, awkward_dir, max_cloud_pct=3).collect()
    } == {0, 1}
    scenes = (
        spectral_indices(spark, awkward_dir, max_cloud_pct=50)
        .select("scene_id")
        .distinct()
        .collect()
    )
    assert {cloud_pct_by_scene[scene_id] for (scene_id,) in scenes} == {
        0,
        1,
        3,
        5,
        19.99,
        20,
    }


def test_zero_depth_tree_predicts_single_class(spark, awkward_dir):
    assert (
        merged_cart_map(spark, awkward_dir, depth=0)
        .select("classification")
        .distinct()
        .count()
        == 1
    )


def test_sample_size_can_be_overridden_per_region(spark, awkward_dir):
    samples = landcover_sample_export(
        spark, awkward_dir, size=7, region_sizes={"west": 3}, metres=10
    ).collect()
    sizes = Counter((row.region, row.cropland) for row in samples)
    assert {(region, size) for (region, _), size in sizes.items()} == {
        ("west", 3),
        ("east/../x", 7),
        ("north", 7),
    }
    assert len(
        {row.id for row in samples if re.fullmatch("ID_[0-9a-f]{15}", row.id)}
    ) == len(samples)
    with pytest.raises(ValueError, match="unknown regions"):
        landcover_sample_export(spark, awkward_dir, region_sizes={"south": 3})


@pytest.mark.parametrize("metres", [100, 1000])
def test_resampled_cells_use_majority_class_by_area(spark, tmp_path, metres):
    ring = [
        {"lon": lon, "lat": lat}
        for lon, lat in [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    ]
    classes = {(-2, 0): 12, (-1, 0): 12, (-2, 1): 3, (0, 0): 12, (1, 0): 3}
    tables = {
        "study_regions": [
            (
                "all",
                1,
                "Land",
                None,
                date(2020, 1, 1),
                date(2021, 1, 1),
                "cover_yearly",
                12,
            )
        ],
        "admin_units": [(1, "Land", None, None, [ring])],
        "cover_yearly": [
            (date(2020, 1, 1), *cell, code) for cell, code in classes.items()
        ],
    }
    scale_factor = metres // 10
    votes = defaultdict(int)
    for (cx, cy), code in classes.items():
        for cell in {
            ((50 * cx + x) // scale_factor, (50 * cy + y) // scale_factor)
            for x in range(50)
            for y in range(50)
        }:
            votes[cell] += 1 if code == 12 else -1
    samples = landcover_sample_export(
        spark, write_input_tables(tmp_path, tables), metres=metres
    ).collect()
    assert {(row.cx, row.cy): row.cropland for row in samples} == {
        cell: vote > 0 for cell, vote in votes.items()
    }
    assert all(
        row.longitude == pytest.approx((row.cx + 0.5) * scale_factor / 10000)
        for row in samples
    )


@pytest.mark.parametrize("metres", [0, 15, 30, 200, 1500])
def test_scale_not_aligned_with_stored_grids_is_rejected(metres):
    with pytest.raises(ValueError, match="nest"):
        grid_at_scale(metres)
