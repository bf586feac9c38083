"""DuckDB reference queries for the compositing jobs."""

from furrow.plans.study_sql import (
    CELL_CENTRE,
    LATEST_VALUE,
    STUDY_SQL,
    format_each,
    containing_regions_sql,
    containing_units_sql,
)
from furrow.settings import LAYERS

_PEAK_NDVI_CTE = "peaks AS (SELECT gx, gy, max(ndvi) AS ndvi FROM clear WHERE ndvi IS NOT NULL GROUP BY ALL)"

MAX_COMPOSITE_SQL = f"""{STUDY_SQL}
SELECT gx, gy, count(*) AS n_obs, {format_each("max({0}) AS {0}", LAYERS)} FROM clear GROUP BY ALL
"""

MEAN_COMPOSITE_SQL = f"""{STUDY_SQL}
SELECT gx, gy, count(*) AS n_obs, {format_each("avg({0}) AS {0}", LAYERS)} FROM clear GROUP BY ALL
"""

MEDIAN_COMPOSITE_SQL = f"""{STUDY_SQL}
SELECT year(acq_ts)::INT AS acq_year, gx, gy, count(*) AS n_obs, {format_each("median({0}) AS {0}", LAYERS)}
FROM clear GROUP BY ALL
"""

MERGED_MOSAIC_SQL = f"""{STUDY_SQL}
SELECT gx, gy, {format_each(LATEST_VALUE, LAYERS)} FROM region_observations GROUP BY ALL
"""

REGION_MEAN_INDEX_MAP_SQL = f"""{STUDY_SQL},
means AS (
    SELECT region, gx, gy, {CELL_CENTRE}, count(*) AS n_obs, avg(ndvi) AS ndvi, avg(ndwi) AS ndwi
    FROM region_observations GROUP BY ALL
)
SELECT region, gx, gy, n_obs, ndvi, ndwi FROM means JOIN {containing_regions_sql("means")} USING (region, lon, lat)
"""

COMPOSITE_CHIP_EXPORT_SQL = f"""{STUDY_SQL}, {_PEAK_NDVI_CTE},
chips AS (SELECT DISTINCT 32 * floor(gx / 32)::BIGINT AS gx0, 32 * floor(gy / 32)::BIGINT AS gy0 FROM peaks)
SELECT gx0, gy0, count(ndvi)::INT AS n_values, list(ndvi ORDER BY i) AS ndvi
FROM (SELECT *, unnest(range(1024)) AS i FROM chips) LEFT JOIN peaks ON gx = gx0 + i % 32 AND gy = gy0 + i // 32
GROUP BY ALL
"""

NEIGHBOURHOOD_STATISTICS_SQL = f"""{STUDY_SQL}, {_PEAK_NDVI_CTE}
SELECT a.gx, a.gy, a.ndvi, count(*)::INT AS n_cells,
       avg(b.ndvi) AS mean_ndvi, min(b.ndvi) AS min_ndvi, max(b.ndvi) AS max_ndvi
FROM (SELECT *, gx + unnest(range(-16, 17)) AS near_gx FROM peaks) a
JOIN peaks b ON b.gx = a.near_gx AND abs(b.gy - a.gy) <= 16 GROUP BY ALL
"""

NDVI_PYRAMID_SQL = f"""{STUDY_SQL},
means AS (SELECT gx, gy, avg(ndvi) AS ndvi FROM clear WHERE ndvi IS NOT NULL GROUP BY ALL)
SELECT level::INT AS level, floor(gx / pow(2, level))::BIGINT AS x, floor(gy / pow(2, level))::BIGINT AS y,
       count(*) AS n_cells, avg(ndvi) AS ndvi
FROM (SELECT *, unnest(range(11)) AS level FROM means) GROUP BY ALL
"""

DISTRICT_NDVI_SERIES_SQL = f"""{STUDY_SQL},
monthly AS (
    SELECT date_trunc('month', acq_ts)::DATE AS month_start, {CELL_CENTRE}, count(*) AS n_obs, avg(ndvi) AS ndvi
    FROM clear WHERE ndvi IS NOT NULL GROUP BY ALL
)
SELECT unit_id, month_start, count(*) AS n_cells, sum(n_obs)::BIGINT AS n_obs, avg(ndvi) AS mean_ndvi
FROM monthly JOIN {containing_units_sql("monthly")} USING (lon, lat) GROUP BY ALL
"""
