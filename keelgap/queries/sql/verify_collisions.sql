WITH vessels AS (
    SELECT mmsi_a, mmsi_b, unnest([mmsi_a, mmsi_b]) AS mmsi, event_rank, collision_ts
    FROM ranked_pairs),
heard AS (
    SELECT *, seconds(ts) - seconds(collision_ts) AS delay,
           if(sog BETWEEN 0 AND 45, sog, NULL) AS speed
    FROM vessels JOIN valid_per_second USING (mmsi))
SELECT mmsi_a, mmsi_b, mmsi, event_rank, collision_ts, max(ts) AS last_ts,
       median(speed) FILTER (delay BETWEEN -600 AND -1) AS sog_before,
       median(speed) FILTER (delay BETWEEN 61 AND 600) AS sog_after,
       CASE WHEN max(delay) <= 60 THEN 'silent'
            WHEN sog_after < 1 THEN 'stopped'
            WHEN sog_before IS NULL OR sog_after IS NULL THEN 'unknown'
            WHEN round(sog_before - sog_after, 2) >= 2 THEN 'slowed'
            ELSE 'sailed_on' END AS outcome
FROM heard
GROUP BY mmsi_a, mmsi_b, mmsi, event_rank, collision_ts
