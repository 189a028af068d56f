SELECT mmsi, fix_id, ts, lat, lon, sog, cog,
       last_value(nullif(trim(name, ' '), '') IGNORE NULLS) OVER track AS name
FROM filter_valid
WINDOW track AS (PARTITION BY mmsi ORDER BY ts, fix_id)
QUALIFY lead(fix_id) OVER track IS NULL
