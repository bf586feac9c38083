"""DuckDB reference queries for the labelled point jobs."""

TRAINING_POINTS_SQL = """
SELECT id, lat, lon, target FROM label_points UNION ALL SELECT id, latitude, longitude, cropland FROM extra_samples
"""

CLASS_BALANCE_SQL = f"""
WITH pooled AS ({TRAINING_POINTS_SQL})
SELECT *, bool_or(share < 0.1) OVER () AS is_unbalanced
FROM (SELECT target, count(*) AS n_points, count(*) / (SELECT count(*) FROM pooled) AS share
      FROM pooled WHERE target IS NOT NULL GROUP BY target)
"""

PARSED_LINES_SQL = r"""
SELECT file_name, line_no, status, if(status = 'ok', fields[1], NULL) AS id, if(status = 'ok', n[2], NULL) AS lat,
       if(status = 'ok', n[3], NULL) AS lon, if(status = 'ok', n[4], NULL)::INT AS target
FROM (
    SELECT *, CASE WHEN len(fields) != 4 THEN 'bad_fields'
                   WHEN n[2] IS NULL OR n[3] IS NULL OR n[4] IS NULL THEN 'bad_number'
                   WHEN abs(n[2]) > 90 OR abs(n[3]) > 180 OR n[4] NOT IN (0, 1) THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM (
        SELECT *, [if(regexp_full_match(f, '[ \t\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*'),
                      TRY_CAST(f AS DOUBLE), NULL) FOR f IN fields] AS n
        FROM (SELECT *, string_split(line, ',') AS fields FROM point_lines WHERE line_no != 1)))
"""
