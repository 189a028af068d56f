SELECT fix_id, mmsi, ts, lat, lon, sog, cog, name FROM cleaned_fixes WHERE sog BETWEEN 1 AND 45
