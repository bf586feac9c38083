"""DuckDB reference queries for the land-cover jobs."""

from furrow.plans.study_sql import (
    CELL_CENTRE,
    COARSE_CENTRE,
    STUDY_SQL,
    containing_regions_sql,
    containing_units_sql,
)

_YEARLY_COVER_CTE = f"yearly AS (SELECT DISTINCT *, {COARSE_CENTRE} FROM cover_yearly WHERE lc_type1 IS NOT NULL)"

CROPLAND_MASK_SQL = f"""{STUDY_SQL},
cover AS (
    SELECT 'cover_yearly' AS cover_source, map_date AS day, cx AS x, cy AS y, {COARSE_CENTRE}, lc_type1 AS code
    FROM cover_yearly
    UNION ALL SELECT 'cover_scenes', acq_ts::DATE, gx, gy, {CELL_CENTRE}, label FROM cover_scenes
)
SELECT region, x, y, cover_source, max(code) AS cover_class, (max(code) = crop_class)::INT AS cropland
FROM cover JOIN study_regions USING (cover_source) JOIN {containing_regions_sql("cover")} USING (region, lon, lat)
WHERE code IS NOT NULL AND day >= start_date AND day < end_date
GROUP BY region, x, y, cover_source, crop_class
"""

SAMPLE_CANDIDATES_SQL = f"""{STUDY_SQL},
cover AS (
    SELECT 'cover_yearly' AS cover_source, map_date AS day, cx, cy, 0 AS gx, 0 AS gy, lc_type1 AS code FROM cover_yearly
    UNION ALL
    SELECT 'cover_scenes', acq_ts::DATE, floor(gx / 50)::BIGINT, floor(gy / 50)::BIGINT, gx, gy, label FROM cover_scenes
),
votes AS (
    SELECT region, crop_class, cx, cy, {COARSE_CENTRE}, code, count(*) AS n
    FROM (SELECT region, crop_class, cx, cy, gx, gy, max(code) AS code
          FROM cover JOIN study_regions USING (cover_source)
          WHERE code IS NOT NULL AND day >= start_date AND day < end_date GROUP BY ALL)
    GROUP BY ALL
)
SELECT region, cx, cy, first(code = crop_class ORDER BY n DESC, code)::INT AS cropland
FROM votes JOIN {containing_regions_sql("votes")} USING (region, lon, lat) GROUP BY ALL
"""

COVER_MODE_COMPOSITE_SQL = """
SELECT acq_year, gx, gy, n_obs, label, n_votes, mean_crops, (label = 4)::INT AS cropland
FROM (SELECT year(acq_ts)::INT AS acq_year, gx, gy, label,
             count(*) OVER cell AS n_obs, avg(crops) OVER cell AS mean_crops,
             count(*) OVER (PARTITION BY year(acq_ts), gx, gy, label) AS n_votes
      FROM (SELECT DISTINCT * FROM cover_scenes WHERE label IS NOT NULL)
      WINDOW cell AS (PARTITION BY year(acq_ts), gx, gy))
QUALIFY row_number() OVER (PARTITION BY acq_year, gx, gy ORDER BY n_votes DESC, label) = 1
"""

COVER_PRODUCT_AGREEMENT_SQL = f"""
SELECT *, CASE WHEN lc_type1 = 12 THEN if(n_cropland > n_cells / 2, 'both', 'yearly_only')
               ELSE if(n_cropland > n_cells / 2, 'scenes_only', 'neither') END AS verdict
FROM (SELECT y.*, count(*)::INT AS n_cells, sum(cropland)::INT AS n_cropland
      FROM (SELECT DISTINCT * FROM cover_yearly WHERE lc_type1 IS NOT NULL) y
      JOIN ({COVER_MODE_COMPOSITE_SQL}) ON acq_year = year(map_date) AND cx = floor(gx / 50) AND cy = floor(gy / 50)
      GROUP BY ALL)
"""

CROPLAND_AREA_BY_DISTRICT_SQL = f"""{STUDY_SQL}, {_YEARLY_COVER_CTE}
SELECT unit_id, map_date, count(*) AS n_cells, count(*) FILTER (lc_type1 = 12) AS n_cropland,
       sum(km2) AS mapped_km2, coalesce(sum(km2) FILTER (lc_type1 = 12), 0) AS cropland_km2
FROM (SELECT *, 0.5566 * 0.5566 * cos(radians(lat)) AS km2 FROM yearly) JOIN {containing_units_sql("yearly")} USING (lon, lat)
GROUP BY ALL
"""

COVER_TRANSITIONS_SQL = f"""{STUDY_SQL}, {_YEARLY_COVER_CTE},
pairs AS (
    SELECT a.lon, a.lat, a.map_date AS from_date, a.lc_type1 AS from_class, b.lc_type1 AS to_class
    FROM yearly a JOIN yearly b ON a.cx = b.cx AND a.cy = b.cy AND year(b.map_date) = year(a.map_date) + 1
)
SELECT *, n_cells / sum(n_cells) OVER (PARTITION BY region, from_date, from_class) AS share
FROM (SELECT region, from_date, from_class, to_class, count(*) AS n_cells
      FROM pairs JOIN {containing_regions_sql("yearly")} USING (lon, lat) GROUP BY ALL)
"""

CROPLAND_FIELDS_SQL = """
WITH RECURSIVE
crop AS (
    SELECT gx, gy
    FROM (SELECT gx, gy, label, count(DISTINCT scene_id) AS n FROM cover_scenes WHERE label IS NOT NULL GROUP BY ALL)
    GROUP BY ALL HAVING first(label ORDER BY n DESC, label) = 4
),
sides AS (
    SELECT a.gx, a.gy, b.gx AS to_gx, b.gy AS to_gy
    FROM (SELECT *, gx + unnest([1, -1, 0, 0]) AS x, gy + unnest([0, 0, 1, -1]) AS y FROM crop) a
    LEFT JOIN crop b ON b.gx = x AND b.gy = y
),
reached AS (
    SELECT gx AS from_gx, gy AS from_gy, gx, gy FROM crop
    UNION SELECT from_gx, from_gy, to_gx, to_gy FROM reached JOIN sides USING (gx, gy) WHERE to_gx IS NOT NULL
)
SELECT from_gx AS gx, from_gy AS gy, count(*) // 4 AS n_cells, count(*) FILTER (to_gx IS NULL) AS perimeter,
       max(s.gx) AS max_gx, min(s.gy) AS min_gy, max(s.gy) AS max_gy
FROM (SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY gx, gy ORDER BY from_gx, from_gy) = 1)
JOIN sides s USING (gx, gy) GROUP BY from_gx, from_gy
"""

COVER_ERROR_MATRIX_SQL = f"""{STUDY_SQL},
labelled AS (SELECT * FROM points JOIN study_regions USING (region) WHERE target IN (0, 1)),
seen AS (
    SELECT id, region, target, max(label) AS label, max(crops) AS crops
    FROM labelled JOIN cover_scenes USING (gx, gy) WHERE acq_ts >= start_date AND acq_ts < end_date GROUP BY ALL
),
verdicts AS (
    SELECT DISTINCT id, region, 'yearly' AS map_name, target AS actual, (lc_type1 = 12)::INT AS predicted
    FROM labelled JOIN cover_yearly ON cx = floor(gx / 50) AND cy = floor(gy / 50) AND year(map_date) = year(end_date)
    UNION ALL SELECT id, region, 'scene_label', target, (label = 4)::INT FROM seen
    UNION ALL SELECT id, region, 'scene_probability', target, (crops >= 0.5)::INT FROM seen
),
entries AS (
    SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT region, unnest(['yearly', 'scene_label', 'scene_probability']) AS map_name FROM study_regions)
)
SELECT region, map_name, actual, predicted, count(id) AS n_points
FROM entries LEFT JOIN verdicts USING (region, map_name, actual, predicted) GROUP BY ALL
"""

COVER_ACCURACY_RANKING_SQL = f"""
WITH totals AS (
    SELECT region, map_name, sum(n_points) AS n,
           sum(n_points) FILTER (actual = 0 AND predicted = 0) AS correct_0,
           sum(n_points) FILTER (actual = 1 AND predicted = 1) AS correct_1,
           sum(n_points) FILTER (actual = 0) AS actual_0, sum(n_points) FILTER (actual = 1) AS actual_1,
           sum(n_points) FILTER (predicted = 0) AS predicted_0, sum(n_points) FILTER (predicted = 1) AS predicted_1
    FROM ({COVER_ERROR_MATRIX_SQL}) GROUP BY ALL
),
scores AS (
    SELECT region, map_name, n::BIGINT AS n_points, d / nullif(n, 0) AS accuracy,
           (n * d - e) / nullif(n * n - e, 0) AS kappa,
           correct_0 / nullif(actual_0, 0) AS producers_0, correct_1 / nullif(actual_1, 0) AS producers_1,
           correct_0 / nullif(predicted_0, 0) AS consumers_0, correct_1 / nullif(predicted_1, 0) AS consumers_1
    FROM (SELECT *, correct_0 + correct_1 AS d, actual_0 * predicted_0 + actual_1 * predicted_1 AS e FROM totals)
)
SELECT *, coalesce(accuracy, 0) > 0 AND 1 = row_number() OVER (
    PARTITION BY region
    ORDER BY accuracy DESC NULLS LAST, list_position(['yearly', 'scene_label', 'scene_probability'], map_name)
) AS is_best
FROM scores
"""
