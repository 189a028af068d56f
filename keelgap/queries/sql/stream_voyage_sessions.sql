WITH gaps AS (
    SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY mmsi ORDER BY ts) AS gap
    FROM filter_valid WHERE sog BETWEEN 1 AND 45)
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes,
       avg(sog) AS mean_sog, max(sog) AS max_sog
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY mmsi ORDER BY ts) AS trip FROM gaps)
GROUP BY mmsi, trip
