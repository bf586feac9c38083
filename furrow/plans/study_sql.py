"""Brute-force DuckDB reference SQL for the shared steps, without binning, blocking or other optimizations.

Queries in the `_sql` modules start with `STUDY_SQL`; DuckDB skips any unreferenced CTEs.
"""

from collections.abc import Sequence

from furrow.settings import LAYERS, MODEL_FEATURES, RAW_BANDS, RAW_LAYERS


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def containing_units_sql(points: str) -> str:
    """Build a point-in-polygon subquery (lon, lat, unit_id) testing each `lon`/`lat` in `points` against all edges."""
    return f"""(
        SELECT p.lon, p.lat, e.unit_id
        FROM (SELECT DISTINCT lon, lat FROM {points} WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) p
        JOIN edges e ON least(y1, y2) <= p.lat AND p.lat < greatest(y1, y2)
        WHERE p.lon < x1 + (p.lat - y1) * (x2 - x1) / (y2 - y1)
        GROUP BY ALL HAVING count(*) % 2 = 1)"""


def containing_regions_sql(points: str, units: str = "region_units") -> str:
    """Build a subquery (lon, lat, region, priority) of the regions that contain each point in `points`."""
    return f"(SELECT DISTINCT lon, lat, region, priority FROM {containing_units_sql(points)} JOIN {units} USING (unit_id))"


def locate_points_sql(points: str, units: str = "region_units") -> str:
    """Build a subquery that deduplicates `points` and adds each point's grid cell and first region by `priority`."""
    return f"""(
        SELECT p.*, region, coalesce(n_regions, 0) AS n_regions,
               coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS is_located,
               CASE WHEN is_located THEN floor(lon * 10000)::BIGINT END AS gx,
               CASE WHEN is_located THEN floor(lat * 10000)::BIGINT END AS gy
        FROM (SELECT DISTINCT * FROM {points}) p
        LEFT JOIN (SELECT lon, lat, arg_min(region, priority) AS region, count(*) AS n_regions
                   FROM {containing_regions_sql(points, units)} GROUP BY ALL) USING (lon, lat))"""


def intersecting_scenes_sql(units: str) -> str:
    """Build a subquery (region, scene_id) of scenes whose footprint intersects a region edge or has a corner inside."""

    def clip_sql(func: str, axis: str, low: str, high: str, default: int) -> str:
        t_low, t_high = (
            f"({bound} - {axis}1) / ({axis}2 - {axis}1)" for bound in (low, high)
        )
        return f"CASE WHEN {axis}1 = {axis}2 THEN {default} ELSE {func}({t_low}, {t_high}) END"

    return f"""(
        SELECT DISTINCT region, scene_id FROM {units} JOIN (
            SELECT scene_id, unit_id FROM scenes JOIN edges
              ON least(y1, y2) <= north AND greatest(y1, y2) >= south
            WHERE least(x1, x2) <= east AND greatest(x1, x2) >= west
              AND greatest(0, {clip_sql("least", "x", "west", "east", 0)}, {clip_sql("least", "y", "south", "north", 0)})
               <= least(1, {clip_sql("greatest", "x", "west", "east", 1)}, {clip_sql("greatest", "y", "south", "north", 1)})
            UNION ALL
            SELECT scene_id, unit_id FROM scenes
            JOIN {containing_units_sql("(SELECT east AS lon, north AS lat FROM scenes)")} ON lon = east AND lat = north
        ) USING (unit_id))"""


CELL_CENTRE = "(gx + 0.5::DOUBLE) / 10000 AS lon, (gy + 0.5::DOUBLE) / 10000 AS lat"
COARSE_CENTRE = "(cx + 0.5::DOUBLE) / 200 AS lon, (cy + 0.5::DOUBLE) / 200 AS lat"
HAS_FEATURES = format_each("{0} IS NOT NULL", MODEL_FEATURES, " AND ")
LATEST_VALUE = "last({0} ORDER BY acq_ts, scene_id) FILTER ({0} IS NOT NULL) AS {0}"

STUDY_SQL = f"""
WITH RECURSIVE
edges AS (
    SELECT unit_id, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
    FROM (SELECT unit_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
          FROM (SELECT unit_id, unnest(rings) AS ring FROM admin_units))
    WHERE a != b
),
region_units AS (
    SELECT region, priority, unit_id FROM study_regions r JOIN admin_units u USING (adm0_name)
    WHERE r.adm1_name IS NULL OR r.adm1_name = u.adm1_name
),
country_units AS (SELECT region, priority, unit_id FROM study_regions JOIN admin_units USING (adm0_name)),
calendar AS (
    SELECT region, k::INT AS interval_no, start_date + 16 * k::INT AS interval_start,
           least(interval_start + 15, end_date) AS interval_end
    FROM (SELECT *, unnest(range((end_date - start_date + 15) // 16)) AS k FROM study_regions)
),
season_scenes AS (
    SELECT region, s.*, acq_ts::DATE - start_date AS day_no, start_date + (day_no // 16 * 16)::INT AS interval_start
    FROM {intersecting_scenes_sql("region_units")} JOIN scenes s USING (scene_id) JOIN study_regions USING (region)
    WHERE collection = 'surface' AND acq_ts >= start_date AND acq_ts < end_date
),
clear AS (
    SELECT scene_id, gx, gy, acq_ts, ingest_ts, s.tile_id,
           p.b2 / 10000 AS b2, p.b3 / 10000 AS b3, p.b4 / 10000 AS b4, p.b8 / 10000 AS b8,
           (p.b8 - p.b4) / nullif(p.b8 + p.b4, 0) AS ndvi,
           (p.b8 - p.b11) / nullif(p.b8 + p.b11, 0) AS ndwi,
           2.5::DOUBLE * (p.b8 - p.b4) / nullif(p.b8 + 6 * p.b4 - 7.5::DOUBLE * p.b2 + 10000, 0) AS evi
    FROM (SELECT DISTINCT * FROM pixel_obs) p JOIN scenes s USING (scene_id)
    WHERE collection = 'surface' AND cloud_pct < 20 AND qa60 & 1024 = 0 AND qa60 & 2048 = 0
),
region_observations AS (SELECT region, day_no, interval_start, c.* FROM clear c JOIN season_scenes USING (scene_id)),
composites AS (
    SELECT region, interval_start, gx, gy, count(*) AS n_obs, {format_each("median({0}) AS {0}", LAYERS)}
    FROM region_observations WHERE day_no % 16 < 15 GROUP BY ALL
),
raw_pixels AS (
    SELECT scene_id, gx0, gy0, i, gx0 + i % width AS gx, gy0 + i // width AS gy,
           {format_each("{0}[i + 1] AS {0}", RAW_BANDS)}
    FROM (SELECT *, unnest(range(width * height)) AS i FROM (SELECT DISTINCT * FROM raw_chips))
),
raw_composites AS (
    SELECT region, DATE '2022-01-01' + (day_no // 16 * 16)::INT AS interval_start, gx, gy, count(*) AS n_obs,
           {format_each("median({0}::DOUBLE) AS {0}", RAW_LAYERS)}
    FROM (SELECT *, acq_ts::DATE - DATE '2022-01-01' AS day_no, (b8 - b4) / nullif(b8 + b4, 0) AS ndvi,
                 2.5::DOUBLE * (b8 - b4) / nullif(b8 + 6 * b4 - 7.5::DOUBLE * b2 + 1, 0) AS evi
          FROM raw_pixels JOIN scenes USING (scene_id) JOIN {intersecting_scenes_sql("country_units")} USING (scene_id))
    WHERE collection = 'raw' AND day_no >= 0 AND acq_ts < DATE '2022-12-31' AND day_no % 16 < 15
    GROUP BY ALL
),
points AS {locate_points_sql("label_points")},
requests AS {locate_points_sql("request_points")},
features AS (
    SELECT * FROM (SELECT region, gx, gy, {format_each("max({0}) AS {0}", MODEL_FEATURES)}
                   FROM region_observations GROUP BY ALL)
    WHERE {HAS_FEATURES}
),
training AS (
    SELECT id, region, target, {format_each("{0}", MODEL_FEATURES)}
    FROM points JOIN features USING (region, gx, gy) WHERE target IN (0, 1)
)
"""
