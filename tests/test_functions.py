"""Tests for column expressions using hand-picked inputs."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode

from furrow.functions.draws import uniform
from furrow.functions.formula import parse_band_formula
from furrow.functions.grid import CELL_GRID, block_index, cell_to_zone
from furrow.functions.literals import literal_table
from furrow.functions.periods import Intervals, in_season
from furrow.functions.spectral import SURFACE_DEFINITIONS, cloud_state, is_cloud_free
from furrow.region import Region
from tests.comparison import create_df, collect_sorted_tuples


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_cell_and_block_indices_round_down_for_negative_coordinates(spark):
    points = create_df(
        spark, [(0.00001, -0.00001), (-90.0, 180.0)], "lat double, lon double"
    )
    cells = points.withColumns(CELL_GRID.cell_of_point())
    assert collect_sorted_tuples(cells.select("gx", "gy", cell_to_zone(5))) == [
        (-1, 0, "-1_0"),
        (1800000, -900000, "36_-18"),
    ]
    gx_df = create_df(spark, [(-4,), (-3,), (-1,), (2,), (3,)], "gx long")
    assert values(gx_df, block_index("gx", 3)) == [-2, -1, -1, 0, 1]


@pytest.mark.parametrize(
    "place", [(None, 0.0), (float("nan"), 0.0), (90.01, 0.0), (0.0, float("-inf"))]
)
def test_cell_is_null_for_invalid_coordinates(spark, place):
    cells = create_df(spark, [place], "lat double, lon double").withColumns(
        CELL_GRID.cell_of_point()
    )
    assert collect_sorted_tuples(cells.select("gx", "gy")) == [(None, None)]


def test_cloud_mask_uses_only_qa60_cloud_bits(spark):
    flags = create_df(
        spark, [(0,), (1024,), (2048,), (3072,), (4096 + 512,), (None,)], "qa60 int"
    )
    assert values(flags, is_cloud_free()) == [True, False, False, False, True, None]
    assert values(flags, cloud_state()) == [
        "unmasked",
        "thick",
        "thin",
        "thick",
        "unmasked",
        "unknown",
    ]


def test_indices_are_null_for_null_inputs_and_zero_denominators(spark):
    rows = [(400, 1000, 3000, 2000), (0, 0, 0, 0), (2000, 500, 2000, None)]
    pixels = create_df(spark, rows, "b2 int, b4 int, b8 int, b11 int")
    result = pixels.select(
        *(SURFACE_DEFINITIONS[name].of(pixels) for name in ("ndvi", "ndwi", "evi"))
    ).collect()
    assert result == [(0.5, 0.2, 0.3125), (None, None, 0.0), (0.6, None, None)]


def test_intervals_have_one_day_gap_and_are_clipped_to_season_end(spark):
    start, end = date(2022, 5, 1), date(2022, 5, 31)
    rows = [
        (datetime(2022, 5, 1, 23, 59) + timedelta(days=day), start, end)
        for day in (0, 14, 15, 16, 30)
    ]
    scenes = create_df(
        spark, rows, "acq_ts timestamp_ntz, start_date date, end_date date"
    )
    assert values(scenes, in_season("acq_ts") & Intervals().covers_scene()) == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert [day.day for day in values(scenes, Intervals().start_for_scene())] == [
        1,
        1,
        1,
        17,
        17,
    ]
    assert [
        day.day for day in values(scenes, Intervals(10, gap_days=0).start_for_scene())
    ] == [1, 11, 11, 11, 31]
    calendar = scenes.limit(1).withColumn(
        "interval_start", explode(Intervals().starts())
    )
    assert [day.day for day in values(calendar, Intervals().end())] == [16, 31]


def test_zero_length_interval_is_rejected():
    with pytest.raises(ValueError):
        Intervals(0)


def test_year_shift_clamps_leap_day_to_february_28():
    region = Region(
        "a", 1, "A", None, date(2020, 2, 29), date(2020, 12, 31), "cover_yearly", 12
    ).years_later(1)
    assert (region.start_date, region.end_date) == (
        date(2021, 2, 28),
        date(2021, 12, 31),
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("B8 - B4 * 2 / 4", 5.5),
        ("(b8 - B4) * -2", -8.0),
        ("B8 / B4 / 2 + +.5e1 - 007.", 7 / 3 / 2 - 2),
        ("1.05 *\n 100", 105.0),
        ("B8 / (B4 - 3)", None),
        ("0 * B8A", None),
    ],
)
def test_formulas_use_floating_point_arithmetic(spark, text, expected):
    bands = create_df(spark, [(7, 3, None)], "b8 int, b4 int, b8a int")
    assert values(
        bands, parse_band_formula(text, {name: col(name) for name in bands.columns})
    ) == [pytest.approx(expected)]


@pytest.mark.parametrize(
    "text",
    [
        "B8 + B99",
        "B8 ** 2",
        "B8 // 2",
        "abs(B8)",
        "B8 +",
        "",
        "B8.real",
        "True",
        "2j",
        "B8; 1",
    ],
)
def test_invalid_formulas_are_rejected(spark, text):
    with pytest.raises(ValueError, match="formula"):
        parse_band_formula(text, {"b8": col("b8")})


def test_random_values_are_uniform_and_uncorrelated_across_purposes_and_seeds(spark):
    random_cols = [
        uniform(["id"], "split"),
        uniform(["id"], "split", seed=1),
        uniform(["id"], "sample"),
    ]
    matrix = np.array(spark.range(20_000).select(*random_cols).collect())
    assert matrix.min() >= 0 and matrix.max() < 1
    assert (
        np.abs(np.sort(matrix, axis=0).T - np.linspace(0, 1, len(matrix))).max() < 0.015
    )
    assert np.abs(np.corrcoef(matrix.T) - np.eye(3)).max() < 0.03


def test_literal_table_preserves_edge_case_values(spark):
    rows = [
        {"name": 'it\'s \\ "é" ${x}', "number": 0.1 + 0.2, "day": date(2020, 2, 29)},
        {"name": ""},
    ]
    table = literal_table(spark, rows, "name string, number double, day date")
    assert table.collect() == [tuple(rows[0].values()), ("", None, None)]
