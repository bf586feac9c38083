"""DuckDB reference queries for the minimum-distance rule experiments."""

from furrow.plans.features_sql import classify_by_distance_sql
from furrow.plans.study_sql import (
    HAS_FEATURES,
    LATEST_VALUE,
    STUDY_SQL,
    format_each,
    intersecting_scenes_sql,
)
from furrow.settings import MODEL_FEATURES

_COUNTS = (
    "count(id) AS n_points, sum((classification = target)::INT)::BIGINT AS n_correct"
)
_ACCURACY = "avg((classification = target)::INT) AS accuracy"
_METHODS = {
    "max": "max({0}) AS {0}",
    "mean": "avg({0}) AS {0}",
    "median": "median({0}) AS {0}",
    "mosaic": LATEST_VALUE,
}

TEMPORAL_TRANSFER_SQL = f"""{STUDY_SQL},
seasons AS (SELECT region, start_date, end_date, unnest([0, 1]) AS year_shift FROM study_regions),
shifted AS (
    SELECT region, year_shift, gx, gy, {format_each("max({0}) AS {0}", MODEL_FEATURES)}
    FROM clear JOIN {intersecting_scenes_sql("region_units")} USING (scene_id) JOIN seasons USING (region)
    WHERE acq_ts >= start_date + to_years(year_shift) AND acq_ts < end_date + to_years(year_shift) GROUP BY ALL
),
scored AS (SELECT * FROM points JOIN shifted USING (region, gx, gy) WHERE target IN (0, 1) AND {HAS_FEATURES})
SELECT region, year_shift, {_COUNTS}, sum(classification)::BIGINT AS n_cropland, {_ACCURACY}
FROM seasons LEFT JOIN {classify_by_distance_sql("training", "scored", "region")} USING (region, year_shift) GROUP BY ALL
"""

CROSS_REGION_TRANSFER_SQL = f"""{STUDY_SQL},
sets AS (SELECT region AS trained_on, * FROM training UNION ALL SELECT 'merged', * FROM training),
pairs AS (
    SELECT unnest((SELECT list(region) FROM study_regions) || ['merged']) AS trained_on, region AS tested_on
    FROM study_regions
),
scored AS (SELECT * FROM pairs LEFT JOIN training ON region = tested_on)
SELECT trained_on, tested_on, {_COUNTS}, {_ACCURACY}
FROM {classify_by_distance_sql("sets", "scored", "trained_on")} GROUP BY ALL
"""

_METHOD_COMPOSITES_SQL = " UNION ALL ".join(
    f"""SELECT '{method}' AS method, region, gx, gy, {format_each(reducer, MODEL_FEATURES)}
        FROM region_observations GROUP BY ALL"""
    for method, reducer in _METHODS.items()
)

COMPOSITE_METHOD_COMPARISON_SQL = f"""{STUDY_SQL},
scored AS (SELECT * FROM points JOIN ({_METHOD_COMPOSITES_SQL}) USING (region, gx, gy) WHERE target IN (0, 1) AND {HAS_FEATURES})
SELECT region, method, {_COUNTS}, {_ACCURACY}
FROM (SELECT region, unnest({list(_METHODS)}) AS method FROM study_regions)
LEFT JOIN {classify_by_distance_sql("scored", "scored", "region, method")} USING (region, method) GROUP BY ALL
"""
