WITH buckets AS (
    SELECT time_bin, cell_lat, cell_lon, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels
    FROM space_time_bucket GROUP BY ALL)
SELECT b.*, count(*) AS near_fixes, count(DISTINCT mmsi) AS near_vessels
FROM buckets b JOIN space_time_bucket f ON f.time_bin BETWEEN b.time_bin - 1 AND b.time_bin + 1
WHERE abs(f.cell_lat - b.cell_lat) <= 1 AND abs(f.cell_lon - b.cell_lon) <= 1
GROUP BY ALL
