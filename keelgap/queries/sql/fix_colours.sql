SELECT fix_id,
       CASE WHEN sog IS NULL THEN 'blue' WHEN sog <= 0.1e0 THEN 'darkblue' WHEN sog <= 1 THEN 'red'
            WHEN sog <= 5 THEN 'orange' WHEN sog <= 12 THEN 'yellow' ELSE 'green' END AS speed_band
FROM fixes
