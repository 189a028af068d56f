SELECT mmsi_a, mmsi_b, to_timestamp(floor(epoch(least(ts_a, ts_b)) / 60) * 60) AS minute_ts,
       count(DISTINCT (ts_a, ts_b)) AS n_contacts, min(dist_m) AS min_dist_m
FROM worldwide_contacts
WHERE distance_km(lat_a, lon_a, 55.225e0, 14.245e0) <= 92.6e0
  AND distance_km(lat_b, lon_b, 55.225e0, 14.245e0) <= 92.6e0
GROUP BY ALL
