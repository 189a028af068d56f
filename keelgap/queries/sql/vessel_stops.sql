WITH once AS (
    SELECT * FROM filter_valid WHERE sog IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY fix_id) = 1),
gaps AS (
    SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY mmsi ORDER BY ts) AS gap FROM once),
numbered AS (
    SELECT *, count(*) FILTER (gap > 900 OR sog >= 1) OVER (PARTITION BY mmsi ORDER BY ts) AS run
    FROM gaps)
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes,
       arg_min(lat, ts) AS lat, arg_min(lon, ts) AS lon
FROM numbered
WHERE sog < 1
GROUP BY mmsi, run
HAVING epoch(end_ts) - epoch(start_ts) >= 1800
