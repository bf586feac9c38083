"""A small test dataset of edge cases. All data is synthetic, including the malformed CSV lines.

Three countries lie around longitude 0 and latitude 0, a few dozen cells across, so imagery crosses every border and
half of all coordinates are negative.
"""

import itertools
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.settings import RAW_BANDS

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_DAY, _TIME = pa.date32(), pa.timestamp("us")
_RINGS = pa.list_(pa.list_(pa.struct({"lon": _REAL, "lat": _REAL})))
_PROPS = pa.list_(pa.struct({"name": _TEXT, "value": _TEXT}))


def _build_schema(*column_groups: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema(
        [
            (name, data_type)
            for names, data_type in column_groups
            for name in names.split()
        ]
    )


SCHEMAS = {
    "study_regions": _build_schema(
        ("region", _TEXT),
        ("priority", _INT),
        ("adm0_name adm1_name", _TEXT),
        ("start_date end_date", _DAY),
        ("cover_source", _TEXT),
        ("crop_class", _INT),
    ),
    "admin_units": _build_schema(
        ("unit_id", _LONG), ("adm0_name adm1_name adm2_name", _TEXT), ("rings", _RINGS)
    ),
    "scenes": _build_schema(
        ("scene_id", _LONG),
        ("collection", _TEXT),
        ("tile_id", _LONG),
        ("acq_ts ingest_ts", _TIME),
        ("cloud_pct west south east north", _REAL),
        ("props", _PROPS),
    ),
    "pixel_obs": _build_schema(
        ("scene_id tile_id gx gy", _LONG), ("b2 b3 b4 b8 b11 qa60", _INT)
    ),
    "raw_chips": _build_schema(
        ("scene_id gx0 gy0", _LONG),
        ("width height", _INT),
        (" ".join(RAW_BANDS), pa.list_(_INT)),
    ),
    "cover_yearly": _build_schema(
        ("map_date", _DAY), ("cx cy", _LONG), ("lc_type1", _INT)
    ),
    "cover_scenes": _build_schema(
        ("scene_id", _LONG),
        ("acq_ts", _TIME),
        ("gx gy", _LONG),
        ("label", _INT),
        ("crops", _REAL),
    ),
    "terrain": _build_schema(("ex ey", _LONG), ("elevation", _INT)),
    "label_points": _build_schema(("id", _TEXT), ("lat lon", _REAL), ("target", _INT)),
    "extra_samples": _build_schema(
        ("id", _TEXT),
        ("latitude longitude", _REAL),
        ("cropland", _INT),
        ("file_name", _TEXT),
    ),
    "request_points": _build_schema(
        ("id", _TEXT), ("lat lon", _REAL), ("request_ts", _TIME)
    ),
    "point_lines": _build_schema(
        ("file_name", _TEXT), ("line_no", _LONG), ("line", _TEXT)
    ),
}

# One region has a name that is unsafe in a path, and one has no districts and a name that looks like a number.
REGIONS = [
    (
        "east/../x",
        2,
        "Eastland",
        "Rivière",
        date(2020, 2, 29),
        date(2020, 4, 10),
        "cover_scenes",
        4,
    ),
    (
        "west",
        1,
        "West  Land",
        None,
        date(2020, 1, 1),
        date(2020, 3, 20),
        "cover_yearly",
        12,
    ),
    (
        "north",
        3,
        "Northland",
        None,
        date(2020, 1, 1),
        date(2020, 1, 17),
        "cover_yearly",
        12,
    ),
    (
        "007",
        4,
        "West Land",
        None,
        date(2020, 1, 1),
        date(2020, 1, 2),
        "cover_scenes",
        4,
    ),
]
# Borders lie on multiples of 2^-10 degrees, about ten cells, so that points can lie exactly on them.
STEP = 2.0**-10


def as_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of the named input table."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows],
        SCHEMAS[name],
    )


def write_input_tables(input_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            as_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    scenes, pixels, chips = _generate_imagery(rng)
    points = _generate_coordinates(rng)
    labels = [
        (f"p{i}", lat, lon, _generate_target(rng, lat, lon))
        for i, (lat, lon) in enumerate(points)
    ]
    requests = [
        (f"p{i}", *point, datetime(2023, 1, 1) + timedelta(hours=i))
        for i, point in enumerate(_generate_coordinates(rng))
    ]
    yearly_cover_keys = itertools.product(
        (2019, 2020, 2021, 2023), range(-3, 3), range(-2, 3)
    )
    return {
        "study_regions": REGIONS,
        "admin_units": _build_districts(),
        "scenes": scenes,
        "pixel_obs": _with_duplicates(rng, pixels),
        "raw_chips": _with_duplicates(rng, chips),
        "cover_yearly": _with_duplicates(
            rng,
            [
                (date(year, 1, 1), *cell, rng.choice([12, 12, 3, 16, None]))
                for year, *cell in yearly_cover_keys
            ],
        ),
        "cover_scenes": _with_duplicates(rng, _generate_scene_cover(rng)),
        "terrain": [
            (*cell, rng.choice([-20, 0, 800, None]))
            for cell in itertools.product(range(-10, 10), repeat=2)
        ],
        "label_points": _with_duplicates(rng, labels),
        "extra_samples": [
            (rng.choice(["e", "", None]), *point, rng.choice([0, 1, None]), "old.csv")
            for point in points
        ],
        "request_points": _with_duplicates(rng, requests),
        "point_lines": _generate_point_file_lines(rng),
    }


def _ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"lon": x * STEP, "lat": y * STEP} for x, y in (*vertices, vertices[0])]


def _box(west: float, south: float, east: float, north: float) -> list[dict]:
    return _ring(
        (west, south), (east, south), (east, south), (east, north), (west, north)
    )


def _build_districts() -> list[tuple]:
    hole = _box(-7, -3, -4, 0)
    island = _box(-6, -1, -5.5, -0.5)
    disputed = _box(0, -4, 3, 3)
    return [
        (1, "West  Land", "Coast", "Lake", [hole[::-1], _box(-8, -4, 0, 3), island]),
        (2, "West  Land", None, None, [disputed]),
        (3, "Eastland", "Rivière", "Disputed", [disputed[::-1]]),
        (4, "Eastland", "Rivière", "Wedge", [_ring((3, -4), (9, -4), (5, 0), (3, 3))]),
        (5, "Eastland", "Riviere", "Wedge", [_ring((9, -4), (9, 3), (3, 3), (5, 0))]),
        (6, "Northland", "Cap", "Cap", [_ring((-8, 3), (0, 3), (3, 3), (0, 9))]),
        (7, "Northland", "Cap", "Unmapped", []),
    ]


def _is_cropland(gx: float, gy: float) -> bool:
    return (gx // 8 + gy // 8) % 2 == 0


def _generate_imagery(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    scenes, pixels, chips = [], [], []
    scene_ids = iter(rng.sample(range(-500, 500), 200))
    start = datetime(2020, 1, 1)
    microsecond = timedelta(microseconds=1)
    properties = [
        None,
        [],
        [None, (None, "x")],
        [("Orbit", "1"), ("orbit", None), ("orbit", "2")],
        [("Orbit", "2")],
    ]

    def add_scene(collection, acq_ts, cloud_pct, west, south, width, height):
        scene_id = next(scene_ids)
        ingest_delay = rng.choice(
            [timedelta(0), timedelta(hours=168), timedelta(hours=168) + microsecond]
        )
        bbox = [bound / 10000 for bound in (west, south, west + width, south + height)]
        scenes.append(
            (
                scene_id,
                collection,
                west // 20,
                acq_ts,
                acq_ts + ingest_delay,
                cloud_pct,
                *bbox,
                rng.choice(properties),
            )
        )
        return scene_id

    def add_surface_scene(
        acq_ts, cloud_pct, west, south, width, height, corruption_rate=0.2
    ):
        scene_id = add_scene("surface", acq_ts, cloud_pct, west, south, width, height)
        for gx, gy in itertools.product(
            range(west, west + width), range(south, south + height)
        ):
            near_infrared = rng.randint(1500, 3000) + 1500 * _is_cropland(gx, gy)
            values = [
                *(rng.randint(400, 1200) for _ in range(3)),
                near_infrared,
                rng.randint(1000, 2500),
                0,
            ]
            if rng.random() < corruption_rate:
                values[rng.randrange(6)] = rng.choice([None, 0, 1024, 2048, 3072, 4097])
            if rng.random() < corruption_rate / 10:
                values = rng.choice(
                    [[0] * 6, [65535] * 5 + [0], [2000, 1, 500, 2000, 0, 0]]
                )
            pixels.append((scene_id, west // 20, gx, gy, *values))

    add_surface_scene(
        start + timedelta(days=62), 0.0, -25, -25, 50, 50, corruption_rate=0
    )
    for day in (0, 15, 16, 31, 32, 59, 74, 75, 79, 100, 366, 424, 430):
        for acq_ts in (
            start + timedelta(days=day) - microsecond,
            *[start + timedelta(days=day)] * 2,
        ):
            add_surface_scene(
                acq_ts,
                rng.choice([0.0, 5.0, 19.99]),
                rng.randint(-12, 20),
                rng.randint(5, 22),
                18,
                18,
            )
    for cloud_pct in (20.0, None, 100.0, *[3.0] * 12):
        add_surface_scene(start + timedelta(days=3), cloud_pct, -3, 25, 7, 9)
    for extent in (
        (-50, -25, 5, 5),
        (-62, -13, 12, 12),
        (-41, -20, 6, 6),
        (46, -3, 9, 9),
        (200, 200, 2, 2),
    ):
        add_surface_scene(start + timedelta(days=65), 1.0, *extent)
    add_scene("surface", start + timedelta(days=5), 1.0, 1, 1, 4, 4)
    pixels.append((999, 0, 1, 1, 1, 2, 3, 4, 5, 0))

    for day in (-1, 0, 0, 1, 14, 15, 16, 40, 363, 364):
        west, south = rng.choice([-4, -2, 26, 50]), rng.randint(22, 26)
        scene_id = add_scene(
            "raw", datetime(2022, 1, 1) + timedelta(days=day), None, west, south, 8, 8
        )
        for gx0, width, height in ((west, 7, 8), (west + 7, 1, 1)):
            bands = [
                [_random_raw_value(rng) for _ in range(width * height)]
                for _ in RAW_BANDS
            ]
            bands[rng.randrange(len(bands))] = None
            chips.append((scene_id, gx0, south, width, height, *bands))
    chips.append((998, -1, -1, 2, 3, *[None] * len(RAW_BANDS)))
    return scenes, pixels, chips


def _random_raw_value(rng: random.Random) -> int | None:
    return rng.choice([None, 0, *rng.sample(range(5000), 8)])


def _generate_scene_cover(rng: random.Random) -> list[tuple]:
    rows = []
    for scene_id, day in enumerate((70, 58, 59, 59, 59, 80, 100, 400)):
        for gx, gy in itertools.product(range(-6, 56), range(-3, 9)):
            label = (
                4
                if _is_cropland(gx, gy) and rng.random() < 0.8
                else rng.choice([None, 0, 1, 1, 4, 4, 7])
            )
            acq_ts = datetime(2020, 1, 1) + timedelta(days=day)
            rows.append(
                (
                    scene_id,
                    acq_ts,
                    gx,
                    gy,
                    label,
                    rng.choice([None, 0.1, 0.2, 0.49, 0.5]),
                )
            )
    return rng.sample(rows, len(rows) // 2)


def _generate_coordinates(rng: random.Random) -> list[tuple]:
    boundary_points = [
        (y * STEP, x * STEP)
        for x in (-8, -7, -6, -4, 0, 3, 5, 7, 9)
        for y in (-4, -2, -1, 0, 3)
    ]
    invalid_or_extreme_points = [
        (None, 0.0),
        (0.0, None),
        (float("nan"), 0.0),
        (91.0, 0.0),
        (0.0, -1e300),
        (90.0, 180.0),
    ]
    random_points = [
        (rng.uniform(-0.001, 0.004), rng.uniform(-0.002, 0.0045)) for _ in range(300)
    ]
    return (
        random_points
        + boundary_points
        + invalid_or_extreme_points
        + [(0.00265, 0.00015)] * 150
    )


def _generate_target(
    rng: random.Random, lat: float | None, lon: float | None
) -> int | None:
    if lat is None or lon is None or rng.random() < 0.1:
        return rng.choice([0, 0, None, 9])
    is_north = lat >= 3 * STEP
    return int(_is_cropland(lon * 10000, lat * 10000) and not is_north)


def _generate_point_file_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"c{i},{rng.uniform(-0.001, 0.001)!r},{rng.uniform(-0.001, 0.001)!r},{i % 2}"
        for i in range(40)
    ]
    edge_case_lines = [
        "",
        ",,,",
        "ID,Lat,Lon,Target",
        "a,1,2",
        "a,1,2,1,",
        '"a,b",1,2,1',
    ]
    edge_case_lines += [", +.0 ,\t0.,1.0\r", "a,NaN,0,1", "a,١,0,1"]
    edge_case_lines += [
        "a,1e999,0,1",
        "a,9E+1,-180,-0",
        "a,0,0,2",
        "a,0,0,0.5",
        "a,.,0,1",
        "a,1d,0,1",
        "a,0,0,1\n",
        "a,0x1,0,1",
    ]
    files = {
        "a.csv": valid_lines + valid_lines[:2],
        "b.csv": [*edge_case_lines, f"a,{'1' * 50_000}x,0,1"],
        "only_header.csv": [],
    }
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(["\ufeffID,Lat,Lon,Target", *lines], start=1)
    ]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 5% of the rows, repeat the first row to make up about a third of the table, and randomize the order."""
    rows_with_duplicates = (
        rows + rng.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
