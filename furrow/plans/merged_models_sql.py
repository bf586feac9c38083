"""DuckDB reference queries for the feature images that the merged models classify."""

from furrow.plans.study_sql import HAS_FEATURES, LATEST_VALUE, STUDY_SQL, format_each
from furrow.settings import MODEL_FEATURES

MERGED_MOSAIC_FEATURES_SQL = f"""{STUDY_SQL}
SELECT * FROM (SELECT gx, gy, {format_each(LATEST_VALUE, MODEL_FEATURES)} FROM region_observations GROUP BY ALL)
WHERE {HAS_FEATURES}
"""

MERGED_MAXIMUM_FEATURES_SQL = f"""{STUDY_SQL}
SELECT * FROM (SELECT gx, gy, {format_each("max({0}) AS {0}", MODEL_FEATURES)} FROM region_observations GROUP BY ALL)
WHERE {HAS_FEATURES}
"""
