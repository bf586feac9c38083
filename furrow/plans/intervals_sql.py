"""DuckDB reference queries for the interval compositing jobs."""

from furrow.plans.study_sql import (
    CELL_CENTRE,
    STUDY_SQL,
    format_each,
    containing_regions_sql,
)
from furrow.settings import LAYERS

REGION_INTERVAL_COMPOSITES_SQL = f"{STUDY_SQL} SELECT * FROM composites"

REGION_INTERVAL_MOSAIC_SQL = f"""{STUDY_SQL}
SELECT region, gx, gy, {format_each("arg_max({0}, interval_start) FILTER ({0} IS NOT NULL) AS {0}", LAYERS)}
FROM composites GROUP BY ALL
"""

RAW_INTERVAL_COMPOSITES_SQL = f"{STUDY_SQL} SELECT * FROM raw_composites"

LATE_SCENE_REFRESH_SQL = f"""{STUDY_SQL},
outcomes AS (
    SELECT region, interval_start, gx, gy,
           CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'kept' END AS outcome
    FROM (SELECT *, ingest_ts > acq_ts + INTERVAL 168 HOURS AS is_late FROM region_observations)
    WHERE day_no % 16 < 15 GROUP BY ALL
)
SELECT * FROM composites JOIN outcomes USING (region, interval_start, gx, gy)
"""

RAW_MEAN_MAP_SQL = f"""{STUDY_SQL},
means AS (
    SELECT region, gx, gy, {CELL_CENTRE}, count(*) AS n_intervals,
           avg(b4) AS b4, avg(b3) AS b3, avg(b2) AS b2, avg(ndvi) AS ndvi
    FROM raw_composites GROUP BY ALL
)
SELECT region, gx, gy, n_intervals, b4, b3, b2, ndvi
FROM means JOIN {containing_regions_sql("means", "country_units")} USING (region, lon, lat)
"""
