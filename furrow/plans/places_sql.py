"""DuckDB reference queries for the district, region and point jobs."""

from furrow.plans.study_sql import STUDY_SQL, format_each, containing_units_sql
from furrow.settings import LAYERS

REGION_OUTLINES_SQL = f"""{STUDY_SQL}
SELECT region, lon1, lat1, lon2, lat2
FROM (SELECT unit_id, x1 AS lon1, y1 AS lat1, x2 AS lon2, y2 AS lat2 FROM edges
      UNION ALL SELECT unit_id, x2, y2, x1, y1 FROM edges)
JOIN region_units USING (unit_id)
WHERE lon1 < lon2 OR (lon1 = lon2 AND lat1 < lat2)
GROUP BY ALL HAVING count(*) % 2 = 1
"""

POINTS_IN_UNITS_SQL = f"""{STUDY_SQL}
SELECT DISTINCT id, unit_id, adm0_name, adm1_name, adm2_name
FROM label_points JOIN {containing_units_sql("label_points")} USING (lon, lat) JOIN admin_units USING (unit_id)
"""

ASSIGN_REGION_SQL = f"""{STUDY_SQL}
SELECT id, is_located, n_regions::INT AS n_regions, region FROM requests
"""

FIRST_SCENE_VALUES_SQL = f"""{STUDY_SQL}
SELECT id, scene_id, acq_ts, {format_each("{0}", LAYERS)} FROM points LEFT JOIN clear USING (gx, gy)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY acq_ts, scene_id) = 1
"""

POINT_ELEVATION_SQL = f"""{STUDY_SQL}
SELECT id, target, ex, ey, elevation FROM points JOIN terrain ON ex = floor(gx / 3) AND ey = floor(gy / 3)
WHERE elevation IS NOT NULL
"""
