SELECT area_id, to_timestamp((floor(epoch(ts) / 900) - back) * 900) AS window_start,
       count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels
FROM (SELECT *, unnest(range(4)) AS back FROM fixes_in_areas)
GROUP BY ALL
