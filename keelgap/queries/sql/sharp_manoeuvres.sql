WITH once AS (
    SELECT * FROM steered_fixes
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY fix_id) = 1)
SELECT f.fix_id, f.mmsi, f.ts, round(max(e.sog - f.sog), 2) AS speed_drop,
       round(max(180 - abs(180 - abs(e.cog - f.cog))), 2) AS turn_deg
FROM once f JOIN once e ON epoch(e.ts) BETWEEN epoch(f.ts) - 60 AND epoch(f.ts)
WHERE e.mmsi - f.mmsi = 0
GROUP BY ALL
HAVING speed_drop >= 2 OR turn_deg > 30
