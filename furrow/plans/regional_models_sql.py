"""DuckDB reference queries for the closed-form regional classifiers and request point features."""

from furrow.plans.features_sql import classify_by_distance_sql
from furrow.plans.study_sql import (
    CELL_CENTRE,
    STUDY_SQL,
    format_each,
    containing_regions_sql,
)
from furrow.settings import MODEL_FEATURES

MAHALANOBIS_CLASSIFIER_SQL = f"""{STUDY_SQL}
SELECT region, gx, gy, distance_0, distance_1, classification
FROM {classify_by_distance_sql("training", "features", "region")}
"""

_LOG_DENSITY = "- ln(2 * pi() * v_{0}) / 2 - pow({0} - m_{0}, 2) / (2 * v_{0})"

NAIVE_BAYES_CLASSIFIER_SQL = f"""{STUDY_SQL},
overall AS (
    SELECT region, count(*) AS n, 1e-9 * greatest({format_each("var_pop({0})", MODEL_FEATURES)}) AS smoothing
    FROM training GROUP BY ALL
),
classes AS (
    SELECT region, target, count(*) / n AS prior,
           {format_each("avg({0}) AS m_{0}, nullif(var_pop({0}) + smoothing, 0) AS v_{0}", MODEL_FEATURES)}
    FROM training JOIN overall USING (region) GROUP BY region, target, n, smoothing
),
posteriors AS (
    SELECT id, region, target, ln(prior) {format_each(_LOG_DENSITY, MODEL_FEATURES, " ")} AS score
    FROM requests JOIN features USING (region, gx, gy) LEFT JOIN classes USING (region)
)
SELECT id, region, max(score) FILTER (target = 1) - max(score) FILTER (target = 0) AS log_odds,
       (log_odds > 0)::INT AS classification
FROM posteriors GROUP BY id, region
"""

FIRST_SCENE_FEATURES_SQL = f"""{STUDY_SQL},
first_scenes AS (
    SELECT id, first(scene_id ORDER BY acq_ts, scene_id) AS scene_id FROM requests JOIN season_scenes USING (region)
    WHERE cloud_pct < 20 AND west <= lon AND lon < east AND south <= lat AND lat < north GROUP BY id
)
SELECT id, region, {format_each("{0}", MODEL_FEATURES)}
FROM requests LEFT JOIN first_scenes USING (id) LEFT JOIN clear USING (scene_id, gx, gy)
"""

CLIPPED_FEATURES_SQL = f"""{STUDY_SQL}, centres AS (SELECT *, {CELL_CENTRE} FROM features)
SELECT region, gx, gy, {format_each("{0}", MODEL_FEATURES)}
FROM centres JOIN {containing_regions_sql("centres")} USING (region, lon, lat)
"""
