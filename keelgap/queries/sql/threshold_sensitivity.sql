SELECT max_dist_m, max_dt_sec,
       count(DISTINCT (mmsi_a, mmsi_b)) FILTER (mmsi IS NOT NULL) AS n_pairs,
       count(DISTINCT mmsi) AS n_vessels
FROM (SELECT max_dist_m, unnest([5, 10, 30, 60]) AS max_dt_sec
      FROM (SELECT unnest([20, 50, 150, 300, 500]) AS max_dist_m))
LEFT JOIN (SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi FROM fix_pairs)
       ON dist_m <= max_dist_m AND dt_sec <= max_dt_sec
GROUP BY ALL
