"""DuckDB reference query for the request stream's predictions after all requests have been processed."""

from furrow.plans.features_sql import classify_by_distance_sql
from furrow.plans.study_sql import STUDY_SQL

POINT_PREDICTIONS_SQL = f"""{STUDY_SQL}
SELECT id, request_ts, region, classification AS prediction
FROM requests LEFT JOIN {classify_by_distance_sql("training", "features", "region")} USING (region, gx, gy)
"""
