"""Tests for composites and medians, with a focus on skewed groups."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date

import pytest

from furrow.functions.spectral import Layer
from furrow.operators import composites
from furrow.operators.collection import SceneCollection
from furrow.operators.quantiles import compute_weighted_medians
from furrow.plans.composites import approx_median_composite
from furrow.plans.imagery import approx_band_percentiles, approx_monthly_coverage
from furrow.plans.imagery_sql import REGION_COLLECTIONS_SQL, SPECTRAL_INDICES_SQL
from furrow.settings import LAYERS
from tests.comparison import create_df, run_sql, collect_sorted_tuples

ARCHIVES = pytest.mark.parametrize("archive", ["awkward_dir", "data_dir"])


def build_collection(pixels, n_scenes):
    """Build a collection that uses the pixel columns as layers and gives every scene the same footprint."""
    footprint = ["0D AS west", "0D AS south", "2D AS east", "2D AS north"]
    scenes = pixels.sparkSession.range(n_scenes).selectExpr(
        "id AS scene_id", *footprint
    )
    layers = {
        name: Layer((name,), keeps_order=name == "b")
        for name in "abc"
        if name in pixels.columns
    }
    return SceneCollection(scenes, pixels, layers)


@pytest.mark.parametrize("max_values", [3, 100_000])
def test_weighted_medians_match_brute_force(spark, max_values):
    rng = random.Random(5)
    groups = {
        "single": [(2.5, 1)],
        "far apart": [(-1e9, 4), (7.0, 4)],
        "all equal": [(0.1, 1)] * 50,
        "zeros": [(0.0, 1), (-0.0, 1)] * 5 + [(1.0, 9)],
        "one heavy value": [(0.3, 10_000), *((rng.random(), 1) for _ in range(500))],
        "outliers": [(math.inf, 1), (-math.inf, 2), (1e12, 1)]
        + [(rng.gauss(0, 1), rng.randint(1, 3)) for _ in range(900)],
    }
    rows = [
        (name, value, weight)
        for name, entries in groups.items()
        for value, weight in entries
    ]
    medians = compute_weighted_medians(
        create_df(spark, rows, "name string, value double, weight long"),
        ["name"],
        max_values,
    )
    expected = {
        name: statistics.median(
            value for value, weight in entries for _ in range(weight)
        )
        for name, entries in groups.items()
    }
    assert dict(medians.collect()) == expected


@pytest.mark.parametrize(
    "max_stack",
    [20, 300, 1000, 100_000],
    ids=["deep", "many copies", "none deep", "proved"],
)
def test_all_median_strategies_produce_same_composite(spark, max_stack):
    rng = random.Random(6)
    depths = {0: 300, 1: 21, **{gx: rng.randint(1, 20) for gx in range(2, 60)}}
    rows = [
        (
            scene_id,
            gx,
            300 * gx,
            rng.choice([None, rng.random(), 0.5]),
            None if gx < 3 else rng.randint(0, 9),
        )
        for gx, depth in depths.items()
        for scene_id in range(depth)
    ]
    observations = create_df(
        spark,
        rows + rows[::7] + rows[-1:] * 500,
        "scene_id long, gx long, gy long, a double, b int",
    )

    def expected_median(gx, col_index):
        non_null_values = [
            row[col_index]
            for row in rows
            if row[1] == gx and row[col_index] is not None
        ]
        return statistics.median(non_null_values) if non_null_values else None

    image = composites.median(build_collection(observations, 2000), max_stack=max_stack)
    assert collect_sorted_tuples(image) == [
        (gx, 300 * gx, depth, expected_median(gx, 3), expected_median(gx, 4))
        for gx, depth in depths.items()
    ]


def test_layers_are_aggregated_independently(spark):
    rows = [
        (1, 0, 0, 9.0, 1.0, None),
        (2, 0, 0, 1.0, 4.0, None),
        *[(3, 0, 0, 2.0, None, None)] * 2,
    ]
    observations = create_df(
        spark, rows, "scene_id long, gx long, gy long, a double, b double, c double"
    )
    collection = build_collection(
        observations.selectExpr("*", "scene_id AS scene_order"), 4
    )
    assert collect_sorted_tuples(composites.maximum(collection)) == [
        (0, 0, 9.0, 4.0, None)
    ]
    assert collect_sorted_tuples(composites.mosaic(collection)) == [
        (0, 0, 2.0, 4.0, None)
    ]
    assert collect_sorted_tuples(composites.mean(collection)) == [
        (0, 0, 3, 4.0, 2.5, None)
    ]


def sorted_values_by_key(rows, key_cols):
    values_by_key = defaultdict(list)
    for row in rows:
        for layer in LAYERS:
            if row[layer] is not None:
                values_by_key[(*(row[name] for name in key_cols), layer)].append(
                    row[layer]
                )
    return {key: sorted(values) for key, values in values_by_key.items()}


@ARCHIVES
def test_approx_median_rank_error_is_within_one_percent(request, spark, archive):
    input_dir = request.getfixturevalue(archive)
    observations = run_sql(SPECTRAL_INDICES_SQL, input_dir).to_pylist()
    values_by_key = sorted_values_by_key(observations, ["gx", "gy"])
    image = approx_median_composite(spark, input_dir).collect()
    assert sum(row.n_obs for row in image) == len(observations)
    for row in image:
        for layer in LAYERS:
            if values := values_by_key.get((row.gx, row.gy, layer)):
                assert (
                    values[math.ceil(0.49 * len(values)) - 1]
                    <= row[layer]
                    <= values[math.floor(0.51 * len(values))]
                )
            else:
                assert row[layer] is None


def test_skewed_cell_median_is_exact_and_does_not_affect_other_cells(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "id AS scene_id", "0L AS gx", "0L AS gy", "double(id) AS a"
    )
    small_df = create_df(
        spark,
        [(1, 1500, 0, 0.1), (2, 1500, 0, 0.9)],
        "scene_id long, gx long, gy long, a double",
    )
    baseline, combined = (
        collect_sorted_tuples(composites.median(build_collection(df, 200_000)))
        for df in (small_df, skewed_df.union(small_df))
    )
    assert baseline == [(1500, 0, 2, 0.5)] and combined == [
        (0, 0, 200_000, 99_999.5),
        *baseline,
    ]


@ARCHIVES
def test_approx_percentile_rank_error_is_within_one_thousandth(request, spark, archive):
    input_dir = request.getfixturevalue(archive)
    values_by_key = sorted_values_by_key(
        run_sql(REGION_COLLECTIONS_SQL, input_dir).to_pylist(), ["region"]
    )
    result = approx_band_percentiles(spark, input_dir).collect()
    assert {row[:2]: row.n_values for row in result} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in result:
        values, n = values_by_key[row[:2]], row.n_values
        for quantile, estimate in zip(
            (0.02, 0.25, 0.5, 0.75, 0.98), row[3:], strict=True
        ):
            min_rank = max(1, math.floor((quantile - 0.001) * n))
            max_rank = min(n, math.ceil((quantile + 0.001) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@ARCHIVES
def test_approx_coverage_is_within_five_percent(request, spark, archive):
    input_dir = request.getfixturevalue(archive)
    rows_by_month = defaultdict(list)
    for row in run_sql(SPECTRAL_INDICES_SQL, input_dir).to_pylist():
        rows_by_month[row["acq_ts"].date().replace(day=1)].append(row)
    result = collect_sorted_tuples(approx_monthly_coverage(spark, input_dir))
    cumulative_cells = set()
    assert [row[0] for row in result] == sorted(rows_by_month)
    for month, n_scenes, n_cells, n_cells_to_date in result:
        cells = {(row["gx"], row["gy"]) for row in rows_by_month[month]}
        cumulative_cells |= cells
        assert n_scenes == len({row["scene_id"] for row in rows_by_month[month]})
        assert (n_cells, n_cells_to_date) == pytest.approx(
            (len(cells), len(cumulative_cells)), rel=0.05, abs=2
        )
