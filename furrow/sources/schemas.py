"""Explicit schemas for the input tables. Schemas are never inferred at read time."""

from collections.abc import Iterable

from furrow.settings import RAW_BANDS

TABLE_SCHEMAS = {
    "study_regions": (
        "region string, priority int, adm0_name string, adm1_name string, start_date date, end_date date, "
        "cover_source string, crop_class int"
    ),
    "admin_units": (
        "unit_id bigint, adm0_name string, adm1_name string, adm2_name string, "
        "rings array<array<struct<lon: double, lat: double>>>"
    ),
    "scenes": (
        "scene_id bigint, collection string, tile_id bigint, acq_ts timestamp_ntz, ingest_ts timestamp_ntz, "
        "cloud_pct double, west double, south double, east double, north double, "
        "props array<struct<name: string, value: string>>"
    ),
    "pixel_obs": (
        "scene_id bigint, tile_id bigint, gx bigint, gy bigint, b2 int, b3 int, b4 int, b8 int, b11 int, qa60 int"
    ),
    "raw_chips": (
        "scene_id bigint, gx0 bigint, gy0 bigint, width int, height int, "
        + ", ".join(f"{band} array<int>" for band in RAW_BANDS)
    ),
    "cover_yearly": "map_date date, cx bigint, cy bigint, lc_type1 int",
    "cover_scenes": "scene_id bigint, acq_ts timestamp_ntz, gx bigint, gy bigint, label int, crops double",
    "terrain": "ex bigint, ey bigint, elevation int",
    "label_points": "id string, lat double, lon double, target int",
    "extra_samples": "id string, latitude double, longitude double, cropland int, file_name string",
    "request_points": "id string, lat double, lon double, request_ts timestamp_ntz",
    "point_lines": "file_name string, line_no bigint, line string",
}


def double_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema fragment that declares a `double` column for each name."""
    return ", ".join(f"{name} double" for name in names)
