WITH declared AS (
    SELECT mmsi, ts, upper(trim(destination, ' ')) AS bound_for FROM static_reports
    WHERE ts IS NOT NULL AND mmsi > 0 AND bound_for NOT IN ('', 'UNKNOWN')
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY report_id DESC) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts)
              - row_number() OVER (PARTITION BY mmsi, bound_for ORDER BY ts) AS run
    FROM declared)
SELECT mmsi, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY mmsi ORDER BY min(ts)) AS valid_to,
       bound_for AS destination, count(*) AS n_reports
FROM numbered
GROUP BY mmsi, bound_for, run
