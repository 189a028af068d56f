WITH calls AS (
    SELECT mmsi, ts, fix_id, min(area_id) AS area_id
    FROM filter_valid
    JOIN watch_areas ON distance_m(lat, lon, center_lat, center_lon) <= radius_nm * 1852
    WHERE kind = 'harbour' AND sog < 1
    GROUP BY ALL)
SELECT p.area_id AS from_area_id, area_id AS to_area_id, count(*) AS n_passages,
       count(DISTINCT mmsi) AS n_vessels, median(epoch(ts) - epoch(p.ts)) AS median_sec
FROM (SELECT *, lag(calls) OVER (PARTITION BY mmsi ORDER BY ts, fix_id) AS p FROM calls)
WHERE p.area_id <> area_id
GROUP BY ALL
