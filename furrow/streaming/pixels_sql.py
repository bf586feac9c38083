"""DuckDB reference queries for the pixel streams' output after all pixels have been processed."""

from furrow.plans.study_sql import STUDY_SQL

INGESTED_SCENES_SQL = f"""{STUDY_SQL}
SELECT scene_id, count(*) AS n_obs, count(ndvi) AS n_ndvi, avg(ndvi) AS mean_ndvi, max(evi) AS max_evi
FROM clear GROUP BY ALL
"""

LATEST_MOSAIC_SQL = f"""{STUDY_SQL}
SELECT gx, gy, scene_id, acq_ts, ndvi FROM clear WHERE ndvi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gx, gy ORDER BY acq_ts DESC, scene_id DESC) = 1
"""

INTERVAL_NDVI_SQL = f"""{STUDY_SQL}
SELECT region, tile_id, interval_start, count(*) AS n_obs, avg(ndvi) AS mean_ndvi, max(ndvi) AS max_ndvi
FROM region_observations WHERE day_no % 16 < 15 AND ndvi IS NOT NULL GROUP BY ALL
"""
