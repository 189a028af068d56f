SELECT area_id, utc_day(ts) AS day, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels,
       count(DISTINCT mmsi) FILTER (sog BETWEEN 1 AND 45) AS n_moving,
       avg(sog) FILTER (sog BETWEEN 1 AND 45) AS mean_sog
FROM fixes_in_areas
GROUP BY ALL
