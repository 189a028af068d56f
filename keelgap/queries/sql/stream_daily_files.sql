SELECT mmsi, utc_day(ts) AS day, count(*) AS n_fixes, min(ts) AS first_ts, max(ts) AS last_ts
FROM parse_fixes ANTI JOIN quarantine_report_lines USING (file_name, line_no)
GROUP BY ALL
