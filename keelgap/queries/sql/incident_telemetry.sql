WITH minutes AS (
    SELECT *, unnest(range(-10, 10))::INTEGER AS minute_no
    FROM (SELECT DISTINCT incident_id, epoch(ts) AS t, unnest([mmsi_a, mmsi_b]) AS mmsi
          FROM incidents)
    WHERE t IS NOT NULL AND mmsi IS NOT NULL)
SELECT incident_id, m.mmsi, minute_no, count(fix_id) AS n_fixes,
       min(sog) FILTER (sog BETWEEN 0 AND 45) AS min_sog,
       avg(sog) FILTER (sog BETWEEN 0 AND 45) AS mean_sog,
       last(cog ORDER BY ts, fix_id) FILTER (cog >= 0 AND cog < 360) AS last_cog
FROM minutes m
LEFT JOIN filter_valid f ON f.mmsi = m.mmsi
      AND epoch(ts) >= t + minute_no * 60 AND epoch(ts) < t + minute_no * 60 + 60
GROUP BY ALL
