WITH usable AS (
    SELECT mmsi, ts, report_id,
           nullif(nullif(nullif(trim(COLUMNS('^(name|imo|callsign|ship_type)$'), ' '), ''),
                         'Unknown'), 'Undefined') AS "\1",
           nullif(greatest(COLUMNS('^(size_.)$'), 0), 0) AS "\1"
    FROM static_reports WHERE ts IS NOT NULL AND mmsi > 0)
SELECT mmsi,
       arg_max(name, (ts, report_id)) AS name, arg_max(imo, (ts, report_id)) AS imo,
       arg_max(callsign, (ts, report_id)) AS callsign,
       arg_max(ship_type, (ts, report_id)) AS ship_type,
       arg_max(size_a, (ts, report_id)) AS size_a, arg_max(size_b, (ts, report_id)) AS size_b,
       arg_max(size_c, (ts, report_id)) AS size_c, arg_max(size_d, (ts, report_id)) AS size_d,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT report_id) AS n_reports
FROM usable
GROUP BY mmsi
