SELECT mmsi, first(trim(name, ' ') ORDER BY ts, fix_id) AS vessel_name
FROM cleaned_fixes
WHERE trim(name, ' ') <> ''
GROUP BY mmsi
