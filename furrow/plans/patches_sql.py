"""DuckDB reference queries for the patch jobs."""

from collections.abc import Sequence

from furrow.plans.points_sql import PARSED_LINES_SQL
from furrow.plans.study_sql import STUDY_SQL, format_each, locate_points_sql
from furrow.settings import LAYERS, RAW_LAYERS


def extract_patches_sql(
    points_table: str, composites_table: str, layers: Sequence[str]
) -> str:
    """Build a subquery (region, gx, gy, n_values, layers) that extracts the 33x33 patch around each point's cell."""
    latest_value_template = (
        "arg_max({0}, interval_start) FILTER ({0} IS NOT NULL) AS {0}"
    )
    return f"""(
        WITH mosaic AS (SELECT region, gx, gy, {format_each(latest_value_template, layers)} FROM {composites_table} GROUP BY ALL),
        centres AS (SELECT DISTINCT region, gx, gy FROM {points_table} JOIN mosaic USING (region, gx, gy)),
        patch_rows AS (
            SELECT c.region, c.gx, c.gy, k // 33 AS i, {format_each("count({0})", layers, " + ")} AS n_values,
                   {format_each("list({0} ORDER BY k) AS {0}", layers)}
            FROM (SELECT *, unnest(range(1089)) AS k FROM centres) c
            LEFT JOIN mosaic m ON m.region = c.region AND m.gx = c.gx - 16 + k % 33 AND m.gy = c.gy - 16 + k // 33
            GROUP BY ALL)
        SELECT region, gx, gy, sum(n_values)::INT AS n_values, {format_each("list({0} ORDER BY i) AS {0}", layers)}
        FROM patch_rows GROUP BY ALL)"""


LABELED_PATCHES_SQL = f"""{STUDY_SQL}
SELECT id, region, target AS is_cropland, {format_each("{0}", LAYERS)}
FROM points JOIN {extract_patches_sql("points", "composites", LAYERS)} USING (region, gx, gy)
"""

RAW_LABELED_PATCHES_SQL = f"""{STUDY_SQL}, country_points AS {locate_points_sql("label_points", "country_units")}
SELECT id, region, target AS is_crop_or_land, n_values, b1, ndvi
FROM country_points JOIN {extract_patches_sql("country_points", "raw_composites", RAW_LAYERS)} USING (region, gx, gy)
"""

REQUEST_PATCHES_SQL = f"""{STUDY_SQL}
SELECT id, region, coalesce(n_values, 0) AS n_values, {format_each("{0}", LAYERS)}
FROM requests LEFT JOIN {extract_patches_sql("requests", "composites", LAYERS)} USING (region, gx, gy)
"""

LINE_PATCHES_SQL = f"""{STUDY_SQL}, parsed AS ({PARSED_LINES_SQL}), lines AS {locate_points_sql("parsed")}
SELECT file_name, line_no, target, {format_each("{0}", LAYERS)},
       CASE WHEN lines.status != 'ok' THEN 'bad_line' WHEN region IS NULL THEN 'no_region'
            WHEN n_values = 7 * 1089 THEN 'written' ELSE 'incomplete' END AS status
FROM lines LEFT JOIN {extract_patches_sql("lines", "composites", LAYERS)} USING (region, gx, gy)
"""
