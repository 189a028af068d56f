WITH kept AS (
    SELECT area_id, fix_id, mmsi, ts, lat, lon, sog, cog
    FROM (SELECT *, lag(f) OVER (PARTITION BY area_id, mmsi ORDER BY ts, fix_id) AS p
          FROM fixes_in_areas f WHERE kind = 'sea')
    WHERE (p.ts IS NULL OR p.ts = ts OR
           distance_km(p.lat, p.lon, lat, lon) / 1.852e0 / ((epoch(ts) - epoch(p.ts)) / 3600) <= 60)
      AND sog BETWEEN 1 AND 45
      AND (name IS NULL OR NOT regexp_matches(upper(name), 'RESCUE|KBV|SVITZER|PILOT|SAR'))),
history AS (
    SELECT *, round(sog - lag(sog) OVER track, 2) AS faster,
           round(180 - abs(180 - abs(cog - lag(cog) OVER track)), 2) AS turn,
           epoch(ts) - lag(epoch(ts)) OVER track AS gap, lead(ts) OVER track IS NULL AS is_last
    FROM kept WINDOW track AS (PARTITION BY area_id, mmsi ORDER BY ts, fix_id)),
passes AS (
    SELECT a.area_id, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, least(a.ts, b.ts) AS collision_ts,
           distance_m(a.lat, a.lon, b.lat, b.lon) AS dist_m,
           CASE WHEN dist_m <= 20 THEN 50 WHEN dist_m <= 50 THEN 30 ELSE 10 END
           + CASE WHEN greatest(a.turn, b.turn) > 30 THEN 40
                  WHEN greatest(a.turn, b.turn) > 15 THEN 20 ELSE 0 END
           + CASE WHEN least(a.faster, b.faster) <= -2 THEN 30
                  WHEN greatest(a.faster, b.faster) >= 2 THEN 15 ELSE 0 END
           + if(a.gap > 120, -30, 0) + if(a.is_last OR b.is_last, 100, 0) AS danger_score
    FROM history a JOIN history b ON epoch(b.ts) BETWEEN epoch(a.ts) - 30 AND epoch(a.ts) + 30
    WHERE a.area_id - b.area_id = 0 AND b.mmsi - a.mmsi > 0 AND dist_m <= 150
    QUALIFY row_number() OVER (PARTITION BY a.area_id, a.mmsi, b.mmsi
                               ORDER BY round(dist_m, 3), a.ts, b.ts, a.fix_id, b.fix_id) = 1)
SELECT area_id,
       row_number() OVER (PARTITION BY area_id
                          ORDER BY danger_score DESC, round(dist_m, 3), mmsi_a, mmsi_b)
           AS event_rank,
       * EXCLUDE (area_id)
FROM passes
QUALIFY event_rank <= 5
