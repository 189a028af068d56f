SELECT f.mmsi, utc_day(f.ts) AS day, count(*) AS n_steps, count(*) FILTER (is_jump) AS n_jumps,
       max(step_km) FILTER (is_jump) AS max_jump_km
FROM implied_speed JOIN fixes f USING (fix_id) JOIN fixes p ON p.fix_id = prev_fix_id
WHERE dt_sec > 0 AND utc_day(p.ts) = utc_day(f.ts)
GROUP BY ALL
HAVING n_jumps >= 10 AND n_jumps * 5 >= n_steps
