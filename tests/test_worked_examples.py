"""Test jobs on a small dataset with hand-calculated expected values.

The dataset has one country, a two-degree square centered on longitude and latitude 0. Its season has intervals
starting on 1 January, 17 January, 2 February and 18 February 2020.
"""

from datetime import date, datetime

import pytest

from furrow.plans.catalog import least_cloudy_scenes
from furrow.plans.composites import ndvi_pyramid
from furrow.plans.imagery import scene_cloud_audit
from furrow.plans.landcover import (
    cover_product_agreement,
    cover_transitions,
    cropland_area_by_district,
)
from furrow.plans.series import ndvi_phenology, running_mosaic
from tests.comparison import collect_sorted_tuples
from tests.made_up import write_input_tables

FIRST = date(2020, 1, 1)
SECOND = date(2020, 1, 17)
THIRD = date(2020, 2, 2)
FOURTH = date(2020, 2, 18)
Y2019 = date(2019, 1, 1)
Y2020 = date(2020, 1, 1)
Y2022 = date(2022, 1, 1)


def make_scene_row(scene_id, month, day, cloud_pct):
    timestamp = datetime(2020, month, day)
    return (
        scene_id,
        "surface",
        1,
        timestamp,
        timestamp,
        cloud_pct,
        0.0,
        0.0,
        0.01,
        0.01,
        None,
    )


def make_pixel_row(scene_id, gx, ndvi, flags=0):
    return (
        scene_id,
        1,
        gx,
        0,
        100,
        100,
        round(1000 * (1 - ndvi)),
        round(1000 * (1 + ndvi)),
        100,
        flags,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ring = [
        {"lon": lon, "lat": lat}
        for lon, lat in [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    ]
    class_codes_by_year = {Y2019: [12, 12, 12, 3], Y2020: [12, 12, 3, None], Y2022: [3]}
    labels_by_gx = {0: 4, 1: 4, 2: 1, 50: 4, 51: 1, 100: 4}
    tables = {
        "study_regions": [
            ("all", 1, "Land", None, FIRST, date(2020, 3, 1), "cover_yearly", 12)
        ],
        "admin_units": [(7, "Land", None, None, [ring])],
        "scenes": [
            make_scene_row(1, 1, 2, 5.0),
            make_scene_row(2, 1, 3, 5.0),
            make_scene_row(3, 2, 3, 1.0),
            make_scene_row(4, 1, 4, 90.0),
        ],
        "pixel_obs": [
            *[make_pixel_row(1, 0, 0.125)] * 2,
            make_pixel_row(2, 0, 0.375),
            make_pixel_row(3, 0, 0.75),
            make_pixel_row(1, 1, 0.5),
            make_pixel_row(2, 1, 0.0, flags=3072),
            make_pixel_row(3, 1, 0.0, flags=2048),
            make_pixel_row(9, 0, 0.0, flags=None),
        ],
        "cover_yearly": [
            (year_start, cx, 0, code)
            for year_start, codes in class_codes_by_year.items()
            for cx, code in enumerate(codes)
        ],
        "cover_scenes": [
            (1, datetime(2020, 6, 1), gx, 0, label, 0.5)
            for gx, label in labels_by_gx.items()
        ],
    }
    return write_input_tables(tmp_path_factory.mktemp("worked"), tables)


def test_phenology(spark, folder):
    # Cell 0 has a median NDVI of 0.25 in the first interval and 0.75 in the third, 32 days later.
    assert collect_sorted_tuples(ndvi_phenology(spark, folder)) == [
        ("all", 0, 0, 2, 0.75, 0.25, THIRD, 0.5 / 32),
        ("all", 1, 0, 1, 0.5, 0.5, FIRST, None),
    ]


def test_running_mosaic(spark, folder):
    assert collect_sorted_tuples(
        running_mosaic(spark, folder).select(
            "gx", "interval_start", "ndvi", "source_start"
        )
    ) == [
        (0, FIRST, 0.25, FIRST),
        (0, SECOND, 0.25, FIRST),
        (0, THIRD, 0.75, THIRD),
        (0, FOURTH, 0.75, THIRD),
        *((1, start, 0.5, FIRST) for start in (FIRST, SECOND, THIRD, FOURTH)),
    ]


def test_pyramid(spark, folder):
    # The cell means, 1.25 / 3 and 0.5, are weighted equally even though one cell has three observations.
    pyramid_df = ndvi_pyramid(spark, folder, top_level=1).select(
        "level", "n_cells", "ndvi"
    )
    assert collect_sorted_tuples(pyramid_df.filter("level = 1")) == [
        (1, 2, pytest.approx((1.25 / 3 + 0.5) / 2))
    ]


def test_transitions(spark, folder):
    transitions = collect_sorted_tuples(cover_transitions(spark, folder))
    assert transitions == [
        ("all", Y2019, 12, 3, 1, 1 / 3),
        ("all", Y2019, 12, 12, 2, 2 / 3),
    ]


def test_product_agreement(spark, folder):
    assert collect_sorted_tuples(cover_product_agreement(spark, folder)) == [
        (Y2020, 0, 0, 12, 3, 2, "both"),
        (Y2020, 1, 0, 12, 2, 1, "yearly_only"),
        (Y2020, 2, 0, 3, 1, 1, "scenes_only"),
    ]


def test_cropland_area(spark, folder):
    def approx_area_km2(n_cells):
        return pytest.approx(n_cells * 0.30980356)

    assert collect_sorted_tuples(cropland_area_by_district(spark, folder)) == [
        (7, Y2019, 4, 3, approx_area_km2(4), approx_area_km2(3)),
        (7, Y2020, 3, 2, approx_area_km2(3), approx_area_km2(2)),
        (7, Y2022, 1, 0, approx_area_km2(1), 0),
    ]


def test_least_cloudy_scenes(spark, folder):
    ranked_df = least_cloudy_scenes(spark, folder, limit=2).select(
        "interval_start", "cloud_rank", "scene_id"
    )
    assert collect_sorted_tuples(ranked_df) == [
        (FIRST, 1, 1),
        (FIRST, 2, 2),
        (THIRD, 1, 3),
    ]


def test_cloud_audit(spark, folder):
    audit_df = scene_cloud_audit(spark, folder).select(
        "scene_id", "status", "n_pixels", "n_unmasked", "n_thick", "n_thin"
    )
    assert collect_sorted_tuples(audit_df) == [
        (1, "ok", 2, 2, 0, 0),
        (2, "ok", 2, 1, 1, 0),
        (3, "ok", 2, 1, 0, 1),
        (4, "no_pixels", 0, 0, 0, 0),
        (9, "unlisted", 1, 0, 0, 0),
    ]
