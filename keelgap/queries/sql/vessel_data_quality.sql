WITH arrivals AS (
    SELECT fix_id, ts AS valid_ts, max(epoch(ts)) OVER (PARTITION BY mmsi ORDER BY fix_id) AS newest
    FROM filter_valid)
SELECT f.mmsi, count(*) AS n_rows, count(valid_ts) AS n_valid,
       n_valid - count(DISTINCT valid_ts) AS n_repeated,
       count(*) FILTER (newest - epoch(valid_ts) > 60) AS n_late,
       count(*) FILTER (is_jump) AS n_jumps, n_valid >= 10 AS enough_fixes
FROM fixes f LEFT JOIN arrivals USING (fix_id) LEFT JOIN implied_speed USING (fix_id)
WHERE f.mmsi IS NOT NULL
GROUP BY f.mmsi
