SELECT utc_day(ts) AS day, count(*) AS n_rows, count(DISTINCT mmsi) AS n_vessels,
       count(DISTINCT file_name) AS n_files, min(ts) AS first_ts, max(ts) AS last_ts
FROM parse_fixes
GROUP BY ALL
