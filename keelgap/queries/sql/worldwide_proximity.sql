SELECT mmsi_a, mmsi_b, count(DISTINCT (ts_a, ts_b)) AS n_contacts, min(dist_m) AS min_dist_m,
       min(least(ts_a, ts_b)) AS first_ts, max(greatest(ts_a, ts_b)) AS last_ts
FROM worldwide_contacts
GROUP BY ALL
