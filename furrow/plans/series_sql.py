"""DuckDB reference queries for the time series jobs."""

from furrow.plans.study_sql import STUDY_SQL, format_each
from furrow.settings import INDICES, LAYERS

_NON_NULL_NDVI_CTE = "green AS (SELECT region, gx, gy, interval_start, ndvi FROM composites WHERE ndvi IS NOT NULL)"

POINT_INDEX_SERIES_SQL = f"""{STUDY_SQL}
SELECT id, region, target, {format_each("list({0} ORDER BY interval_no) AS {0}", INDICES)}
FROM points JOIN calendar USING (region) LEFT JOIN composites USING (region, interval_start, gx, gy) GROUP BY ALL
"""

CLASS_SIGNATURES_SQL = f"""{STUDY_SQL}
SELECT region, interval_start, target, layer, count(*) AS n_points, avg(value) AS mean_value,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM (SELECT region, interval_start, target,
             unnest([{format_each("'{0}'", LAYERS)}]) AS layer, unnest([{format_each("{0}", LAYERS)}]) AS value
      FROM points JOIN composites USING (region, gx, gy))
WHERE target IN (0, 1) AND value IS NOT NULL GROUP BY ALL
"""

NDVI_PHENOLOGY_SQL = f"""{STUDY_SQL}, {_NON_NULL_NDVI_CTE}
SELECT region, gx, gy, count(*)::INT AS n_intervals, max(ndvi) AS peak_ndvi, min(ndvi) AS low_ndvi,
       first(interval_start ORDER BY ndvi DESC, interval_start) AS peak_start, max(slope) AS max_slope
FROM (SELECT *, (lead(ndvi) OVER w - ndvi) / (lead(interval_start) OVER w - interval_start) AS slope
      FROM green WINDOW w AS (PARTITION BY region, gx, gy ORDER BY interval_start))
GROUP BY ALL
"""

RUNNING_MOSAIC_SQL = f"""{STUDY_SQL}, {_NON_NULL_NDVI_CTE}
SELECT c.region, c.interval_start, gx, gy,
       arg_max(ndvi, g.interval_start) AS ndvi, max(g.interval_start) AS source_start
FROM calendar c JOIN green g ON g.region = c.region AND g.interval_start <= c.interval_start GROUP BY ALL
"""
