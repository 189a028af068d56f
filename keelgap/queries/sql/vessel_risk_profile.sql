WITH exposure AS (
    SELECT mmsi, coalesce(sum(report_interval_sec) FILTER (report_interval_sec <= 600), 0)::BIGINT
               AS underway_sec
    FROM fix_history GROUP BY mmsi)
SELECT mmsi, underway_sec, count(event_rank) AS n_partners, max(danger_score) AS max_score,
       min(dist_m) AS min_dist_m,
       arg_min(if(mmsi = mmsi_a, mmsi_b, mmsi_a), event_rank) AS worst_partner,
       n_partners * 3600 / nullif(underway_sec, 0) AS partners_per_hour
FROM exposure LEFT JOIN ranked_pairs ON mmsi IN (mmsi_a, mmsi_b)
GROUP BY mmsi, underway_sec
