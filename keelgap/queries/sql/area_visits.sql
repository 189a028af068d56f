WITH places AS (
    SELECT fix_id, row_number() OVER (PARTITION BY mmsi ORDER BY ts) AS nth FROM valid_per_second),
breaks AS (
    SELECT *, nth - lag(nth) OVER stay > 1 OR epoch(ts) - lag(epoch(ts)) OVER stay > 1800 AS anew
    FROM fixes_in_areas JOIN places USING (fix_id)
    WINDOW stay AS (PARTITION BY area_id, mmsi ORDER BY ts))
SELECT area_id, mmsi, min(ts) AS entered, max(ts) AS left_at, count(*) AS n_fixes
FROM (SELECT *, count(*) FILTER (anew) OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS visit
      FROM breaks)
GROUP BY area_id, mmsi, visit
