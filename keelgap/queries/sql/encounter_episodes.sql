WITH timed AS (SELECT *, least(ts_a, ts_b) AS ts FROM scored_pairs),
gaps AS (
    SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY ts) AS gap
    FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY ts) AS episode
    FROM gaps)
SELECT mmsi_a, mmsi_b, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_contacts,
       min(dist_m) AS min_dist_m, max(danger_score) AS peak_score,
       epoch(end_ts) - epoch(start_ts) >= 600 AND max(cog_points + sog_points) = 0 AS is_escort
FROM numbered
GROUP BY mmsi_a, mmsi_b, episode
