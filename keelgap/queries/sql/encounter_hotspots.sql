WITH spots AS (
    SELECT floor((collision_lat - 55.225e0) / 0.01e0)::INTEGER AS cell_lat,
           floor((collision_lon - 14.245e0) / 0.01e0)::INTEGER AS cell_lon,
           count(*) AS n_events, max(danger_score) AS max_score, avg(danger_score) AS mean_score
    FROM ranked_pairs GROUP BY ALL)
SELECT spots.*, count(DISTINCT mmsi) AS n_vessels,
       n_events / nullif(n_vessels, 0) AS events_per_vessel
FROM spots LEFT JOIN space_time_bucket USING (cell_lat, cell_lon)
GROUP BY 1, 2, 3, 4, 5
