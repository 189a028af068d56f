WITH counted AS (SELECT *, count(*) OVER (PARTITION BY mmsi) AS n FROM filter_valid)
SELECT g.mmsi AS ghost_mmsi, h.mmsi AS host_mmsi, g.n AS n_fixes,
       count(DISTINCT g.fix_id) AS n_echoed, min(ts) AS first_ts
FROM counted g JOIN counted h USING (ts, lat, lon)
WHERE g.n < 10 AND h.n >= 10
GROUP BY ALL
