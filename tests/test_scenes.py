"""Tests for searching and ordering the scene catalog."""

import random
from datetime import datetime

from furrow.operators.scenes import (
    split_footprints,
    find_scenes_over_depth_limit,
    with_first_covering_scene,
    with_scene_order,
)
from tests.comparison import create_df, collect_sorted_tuples

SCENES_SCHEMA = "region string, acq_ts timestamp_ntz, scene_id long, west double, south double, east double, north double"


def random_scenes(rng, n_scenes):
    corners = [
        (rng.randint(-20, 20) / 10, rng.randint(-20, 20) / 10) for _ in range(n_scenes)
    ]
    return [
        (
            rng.choice("ab"),
            datetime(2020, 1, rng.randint(1, 9)),
            -i,
            x,
            y,
            x + width,
            y + rng.choice([width, 0.1]),
        )
        for i, (x, y) in enumerate(corners)
        for width in [rng.choice([0.0003, 0.1, 0.5, 0.7, 2.0])]
    ]


def test_first_covering_scene_matches_brute_force(spark):
    rng = random.Random(3)
    scenes = random_scenes(rng, 150)
    points = [
        (
            i,
            rng.choice(["a", "b", None]),
            rng.randint(-25, 40) / 10,
            rng.randint(-25, 40) / 10,
        )
        for i in range(900)
    ]
    points += [
        (900, None, None, None),
        *[(1000 + i, "a", 0.5, 0.5) for i in range(450)],
    ]

    def find_first_scene_id(region, lon, lat):
        covering_scenes = [
            s[1:3]
            for s in scenes
            if s[0] == region and s[3] <= lon < s[5] and s[4] <= lat < s[6]
        ]
        return min(covering_scenes)[1] if covering_scenes else None

    result = with_first_covering_scene(
        create_df(spark, points, "id int, region string, lon double, lat double"),
        create_df(spark, scenes, SCENES_SCHEMA),
    )
    assert collect_sorted_tuples(result.select("id", "scene_id")) == [
        (point[0], find_first_scene_id(*point[1:])) for point in points
    ]


def test_split_footprints_prunes_near_duplicate_footprints(spark):
    rng = random.Random(5)
    bboxes = [
        [bound + rng.uniform(0, 0.01) for bound in (0.1, 0.1, 1.2, 1.2)]
        for _ in range(5000)
    ]
    scenes = create_df(
        spark,
        [
            ("a", datetime(2020, 1, 1), scene_id, *bbox)
            for scene_id, bbox in enumerate(bboxes)
        ],
        SCENES_SCHEMA,
    )
    assert split_footprints(scenes).count() < 1000


def test_scenes_are_ordered_by_timestamp_then_id(spark):
    scenes = random_scenes(random.Random(4), 200)
    ordered = collect_sorted_tuples(
        with_scene_order(create_df(spark, scenes, SCENES_SCHEMA)).select(
            "scene_order", "acq_ts", "scene_id"
        )
    )
    assert [row[1:] for row in ordered] == sorted(scene[1:3] for scene in scenes)


def test_finds_scenes_whose_footprint_overlap_exceeds_depth_limit(spark):
    locations = [("a", 0.0)] * 3 + [("b", 0.0)] * 2 + [("a", 5.0)] * 3
    rows = [
        (region, datetime(2020, 1, 1), i, x, 0.0, x + 0.6, 0.6)
        for i, (region, x) in enumerate(locations)
    ]
    scenes = create_df(spark, rows, SCENES_SCHEMA)
    assert find_scenes_over_depth_limit(scenes, ["region"], 3) is None
    assert collect_sorted_tuples(
        find_scenes_over_depth_limit(scenes, ["region"], 2)
    ) == [(0,), (1,), (2,), (5,), (6,), (7,)]
    assert collect_sorted_tuples(find_scenes_over_depth_limit(scenes, [], 4)) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
