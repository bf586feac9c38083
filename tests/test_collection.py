"""Tests for layer selection and pixel filtering in an image collection."""

import pytest

from furrow.operators.collection import SceneCollection
from furrow.sources.schemas import TABLE_SCHEMAS
from tests.comparison import create_df, collect_sorted_tuples

CLEAR_PIXEL = (1, 7, 0, 0, 400, 500, 1000, 3000, 2000, 0)
NULL_RED_PIXEL = (1, 7, 1, 0, 400, 500, None, 3000, 2000, 4096)
CLOUDY_PIXEL = (1, 7, 2, 0, 400, 500, 1000, 3000, 2000, 2048)
UNKNOWN_SCENE_PIXEL = (2, 7, 0, 0, 400, 500, 1000, 3000, 2000, 0)


@pytest.fixture
def collection(spark):
    pixels = create_df(
        spark,
        [CLEAR_PIXEL, CLEAR_PIXEL, NULL_RED_PIXEL, CLOUDY_PIXEL, UNKNOWN_SCENE_PIXEL],
        TABLE_SCHEMAS["pixel_obs"],
    )
    return SceneCollection.surface(
        pixels, create_df(spark, [(1, "north")], "scene_id long, region string")
    )


def test_observations_exclude_cloudy_pixels_and_unknown_scenes(collection):
    selected = collection.select(["ndvi", "b2"])
    clear_row = (1, 0, 0, "north", 0.5, 0.04)
    null_red_row = (1, 1, 0, "north", None, 0.04)
    assert collect_sorted_tuples(selected.observations(["region"])) == [
        clear_row,
        clear_row,
        null_red_row,
    ]
    assert collect_sorted_tuples(selected.distinct_observations(["region"])) == [
        clear_row,
        null_red_row,
    ]
    assert collect_sorted_tuples(
        selected.staged(["region"]).distinct_observations(["region"])
    ) == [clear_row, null_red_row]


def test_select_keeps_only_bands_required_by_layers(collection):
    assert collection.select(["ndwi"]).digital_numbers().columns == [
        "scene_id",
        "gx",
        "gy",
        "b11",
        "b8",
    ]


def test_known_drops_pixels_where_layer_is_null(collection):
    assert collect_sorted_tuples(collection.known("ndvi").distinct_observations()) == [
        (1, 0, 0, 0.5)
    ]


def test_select_rejects_unknown_layer(collection):
    with pytest.raises(ValueError, match="savi"):
        collection.select(["savi"])
