SELECT fix_id, mmsi, ts,
       round(sog - p.sog, 2) AS delta_sog,
       round(CASE WHEN abs(cog - p.cog) > 180 THEN 360 - abs(cog - p.cog)
                  ELSE coalesce(abs(cog - p.cog), 0) END, 2) AS delta_cog,
       seconds(ts) - seconds(p.ts) AS report_interval_sec,
       (next_id IS NULL)::INTEGER AS is_last_signal
FROM (SELECT *, lag(f) OVER track AS p, lead(fix_id) OVER track AS next_id
      FROM moving_fixes f WINDOW track AS (PARTITION BY mmsi ORDER BY ts, fix_id))
