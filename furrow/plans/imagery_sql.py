"""DuckDB reference queries for the pixel-level imagery jobs."""

from furrow.plans.study_sql import STUDY_SQL, format_each
from furrow.settings import LAYERS, RAW_BANDS, STORED_BANDS

SPECTRAL_INDICES_SQL = f"""{STUDY_SQL}
SELECT scene_id, gx, gy, acq_ts, {format_each("{0}", LAYERS)} FROM clear
"""

REGION_COLLECTIONS_SQL = f"""{STUDY_SQL}
SELECT region, scene_id, gx, gy, acq_ts, {format_each("{0}", LAYERS)} FROM region_observations
"""

CHIPS_TO_PIXELS_SQL = f"""{STUDY_SQL}
SELECT * EXCLUDE (gx0, gy0, i) FROM raw_pixels
"""

BAND_EXPRESSION_SQL = f"""{STUDY_SQL}
SELECT scene_id, gx0, gy0, 'evi' AS formula,
       list(2.5::DOUBLE * ((b8 - b4) / nullif(b8 + 6 * b4 - 7.5::DOUBLE * b2 + 1, 0)) ORDER BY i) AS result
FROM raw_pixels GROUP BY ALL
UNION ALL
SELECT scene_id, gx0, gy0, 'ndwi', list((b8 - b11) / nullif(b8 + b11, 0) ORDER BY i) FROM raw_pixels GROUP BY ALL
"""

_BAND_STATS_TEMPLATE = """'{0}' AS band, count({0}) AS n_values, count(*) FILTER ({0} IS NULL) AS n_masked,
    min({0}) AS min_value, max({0}) AS max_value, avg({0}) AS mean_value"""

BAND_PROFILE_SQL = f"""{STUDY_SQL}, surface_pixels AS (SELECT DISTINCT * FROM pixel_obs)
{format_each(f"SELECT 'surface' AS collection, {_BAND_STATS_TEMPLATE} FROM surface_pixels", STORED_BANDS, " UNION ALL ")}
UNION ALL
{format_each(f"SELECT 'raw' AS collection, {_BAND_STATS_TEMPLATE} FROM raw_pixels", RAW_BANDS, " UNION ALL ")}
"""

SCENE_CLOUD_AUDIT_SQL = """
SELECT scene_id,
       CASE WHEN count(gx) = 0 THEN 'no_pixels' WHEN count(collection) = 0 THEN 'unlisted' ELSE 'ok' END AS status,
       cloud_pct, count(gx) AS n_pixels,
       count(gx) FILTER (qa60 & 1024 != 0) AS n_thick, count(gx) FILTER (qa60 & 3072 = 2048) AS n_thin,
       count(gx) FILTER (qa60 IS NULL) AS n_unknown, count(gx) FILTER (qa60 & 3072 = 0) AS n_unmasked
FROM (SELECT * FROM scenes WHERE collection = 'surface') FULL JOIN (SELECT DISTINCT * FROM pixel_obs) USING (scene_id)
GROUP BY scene_id, cloud_pct
"""
