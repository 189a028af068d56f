WITH compared AS (
    SELECT fix_id, arg_max(fix_id, (ts, -fix_id)) OVER (PARTITION BY mmsi ORDER BY fix_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_id
    FROM filter_valid)
SELECT f.fix_id, f.mmsi,
       CASE WHEN c.fix_id IS NULL THEN 'invalid' WHEN n.ts IS NULL THEN 'ok'
            WHEN f.ts < n.ts THEN 'late' WHEN f.ts = n.ts THEN 'repeat'
            WHEN distance_km(n.lat, n.lon, f.lat, f.lon) / 1.852e0
                 / ((epoch(f.ts) - epoch(n.ts)) / 3600) > 60 THEN 'jump'
            ELSE 'ok' END AS status
FROM fixes f LEFT JOIN compared c ON c.fix_id = f.fix_id LEFT JOIN fixes n ON n.fix_id = newest_id
