WITH declared AS (
    SELECT * FROM static_reports WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY report_id DESC) = 1)
SELECT fix_id, f.mmsi, f.ts, report_id, seconds(f.ts) - seconds(d.ts) AS age_sec,
       destination, draught, d.length
FROM filter_valid f ASOF LEFT JOIN declared d ON d.mmsi = f.mmsi AND f.ts >= d.ts
