SELECT fix_id, mmsi, ts, lat, lon, sog, cog, name
FROM cleaned_fixes
WHERE name IS NULL OR NOT regexp_matches(upper(name), 'RESCUE|KBV|SVITZER|PILOT|SAR')
