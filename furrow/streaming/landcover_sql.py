"""DuckDB reference query for the land-cover stream's output after all rows have been processed."""

COVER_CHANGES_SQL = """
SELECT gx, gy, count(*) AS n_obs, last(label ORDER BY acq_ts, scene_id) AS label, max(acq_ts) AS last_ts,
       count(*) FILTER (label = 4 AND earlier != 4) AS n_gains, count(*) FILTER (label != 4 AND earlier = 4) AS n_losses
FROM (SELECT *, lag(label) OVER (PARTITION BY gx, gy ORDER BY acq_ts, scene_id) AS earlier
      FROM (SELECT DISTINCT * FROM cover_scenes WHERE label IS NOT NULL))
GROUP BY gx, gy
"""
