"""DuckDB reference queries for the catalog jobs."""

from furrow.plans.study_sql import STUDY_SQL

COLLECTION_SUMMARY_SQL = """
SELECT collection, date_trunc('month', acq_ts)::DATE AS month_start, count(*) AS n_scenes,
       count(DISTINCT tile_id) AS n_tiles, count(*) FILTER (cloud_pct < 20) AS n_low_cloud,
       count(*) FILTER (cloud_pct IS NULL) AS n_cloud_unknown, avg(cloud_pct) AS mean_cloud_pct,
       first(scene_id ORDER BY acq_ts, scene_id) AS first_scene_id
FROM scenes GROUP BY ALL
"""

SCENE_PROPERTY_NAMES_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY collection ORDER BY acq_ts, scene_id) AS place FROM scenes)
SELECT collection, prop.name AS name, count(DISTINCT scene_id) AS n_scenes, count(DISTINCT prop.value) AS n_values,
       bool_or(place = 1) AS in_first_scene
FROM (SELECT collection, scene_id, place, unnest(props) AS prop FROM numbered)
WHERE prop.name IS NOT NULL GROUP BY ALL
"""

REGION_SCENES_SQL = f"""{STUDY_SQL}
SELECT region, scene_id, tile_id, acq_ts, cloud_pct FROM season_scenes WHERE cloud_pct < 20
"""

LEAST_CLOUDY_SCENES_SQL = f"""{STUDY_SQL}
SELECT region, interval_start,
       (row_number() OVER (PARTITION BY region, interval_start ORDER BY cloud_pct, scene_id))::INT AS cloud_rank,
       scene_id, acq_ts, cloud_pct
FROM season_scenes WHERE cloud_pct IS NOT NULL AND day_no % 16 < 15 QUALIFY cloud_rank <= 10
"""

INTERVAL_CALENDAR_SQL = f"""{STUDY_SQL}
SELECT c.*, count(*) FILTER (acq_ts >= c.interval_start AND acq_ts < interval_end) AS n_scenes,
       count(*) FILTER (acq_ts::DATE = interval_end) AS n_skipped
FROM calendar c LEFT JOIN (SELECT region, acq_ts FROM season_scenes WHERE cloud_pct < 20) USING (region) GROUP BY ALL
"""
