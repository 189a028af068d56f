SELECT l.*, n.ts AS next_ts,
       CASE WHEN n.ts IS NULL THEN 'silent'
            WHEN utc_day(n.ts) > DATE '2021-12-31' THEN 'month_end'
            WHEN n.fix_id NOT IN (SELECT fix_id FROM filter_radius) THEN 'left_area'
            WHEN n.sog < 1 THEN 'slowed' ELSE 'other' END AS cause
FROM last_signal l LEFT JOIN filter_valid n ON n.mmsi = l.mmsi AND n.ts > l.ts
QUALIFY row_number() OVER (PARTITION BY l.mmsi ORDER BY n.ts, n.fix_id) = 1
