"""Tests comparing chips, patches, moving windows and fields with brute-force results on small rasters with gaps."""

import itertools
import random
import statistics

import pytest

from furrow.operators.chips import evaluate_formulas, pack_chips, unpack_chips
from furrow.operators.components import find_connected_components
from furrow.operators.fields import find_connected_fields
from furrow.operators.neighbourhoods import compute_window_statistics
from tests.comparison import create_df, collect_sorted_tuples

IMAGE_SCHEMA = "gx long, gy long, a double"
NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))


@pytest.fixture(scope="module")
def image():
    """Return pixel values keyed by cell, with some cells missing and some values null."""
    rng = random.Random(8)
    cells = [
        cell
        for cell in itertools.product(range(-40, 37), range(-35, 6))
        if rng.random() < 0.7
    ]
    return {
        cell: None if rng.random() < 0.1 else rng.uniform(-1, 1)
        for cell in [*cells, (5000, -7000)]
    }


def create_image_df(spark, image):
    return create_df(
        spark, [(*cell, value) for cell, value in image.items()], IMAGE_SCHEMA
    )


def test_pack_and_unpack_chips_round_trip(spark, image):
    chips = pack_chips(create_image_df(spark, image), "a", 8).selectExpr(
        "*", "8 AS width", "8 AS height"
    )
    cells = unpack_chips(chips, ["a"], keep=()).dropna()
    assert collect_sorted_tuples(cells) == sorted(
        (*cell, value) for cell, value in image.items() if value is not None
    )
    assert chips.filter(
        "size(a) != 64 OR n_values != size(array_compact(a)) OR gx0 % 8 != 0"
    ).isEmpty()


def test_formulas_preserve_chip_shape_when_band_is_null(spark):
    schema = "scene_id long, gx0 long, gy0 long, width int, height int, b1 array<int>, b2 array<int>"
    chips = create_df(spark, [(1, 0, 0, 3, 1, [4, 0, None], None)], schema)
    result = evaluate_formulas(
        chips, {"inverse": "1 / B1", "sum": "B1 + B2", "two": "2"}, ["b1", "b2"]
    )
    expected = [
        ("inverse", [0.25, None, None]),
        ("sum", [None] * 3),
        ("two", [2.0] * 3),
    ]
    assert collect_sorted_tuples(result.select("formula", "result")) == expected


@pytest.mark.parametrize(("radius", "block_size"), [(1, 16), (5, 4), (3, 256)])
def test_window_statistics_match_brute_force(spark, image, radius, block_size):
    valid_pixels = {cell: value for cell, value in image.items() if value is not None}
    result = compute_window_statistics(
        create_image_df(spark, image), "a", radius, block_size
    ).collect()
    assert sorted(row[:2] for row in result) == sorted(valid_pixels)
    for gx, gy, *stats in result:
        window = itertools.product(
            range(gx - radius, gx + radius + 1), range(gy - radius, gy + radius + 1)
        )
        values = [valid_pixels[cell] for cell in window if cell in valid_pixels]
        assert stats == pytest.approx(
            [
                valid_pixels[gx, gy],
                len(values),
                statistics.fmean(values),
                min(values),
                max(values),
            ]
        )


def flood_fill(cells):
    fields, unvisited = [], set(cells)
    while unvisited:
        field = [unvisited.pop()]
        for x, y in field:
            neighbours = {(x + dx, y + dy) for dx, dy in NEIGHBOUR_OFFSETS} & unvisited
            unvisited -= neighbours
            field.extend(neighbours)
        perimeter = sum(
            (x + dx, y + dy) not in cells
            for x, y in field
            for dx, dy in NEIGHBOUR_OFFSETS
        )
        xs, ys = zip(*field, strict=True)
        fields.append((*min(field), len(field), perimeter, max(xs), min(ys), max(ys)))
    return sorted(fields)


@pytest.mark.parametrize("block_size", [3, 512])
def test_connected_fields_match_flood_fill(spark, image, block_size):
    zigzag_cells = {
        (x, y)
        for x in range(-20, 20)
        for y in range(20, 50)
        if y % 2 == 0 or x == (19 if y % 4 == 1 else -20)
    }
    cells = {cell for cell, value in image.items() if value is not None} | zigzag_cells
    assert collect_sorted_tuples(
        find_connected_fields(create_df(spark, cells, "gx long, gy long"), block_size)
    ) == flood_fill(cells)


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(10).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
        (9, 5),
        (5, 9),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 2000]
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(create_df(spark, edges, "a long, b long"))
        )
        == expected
    )
