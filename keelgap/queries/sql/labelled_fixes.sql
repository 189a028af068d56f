SELECT fix_id, mmsi, coalesce(vessel_name, 'UNKNOWN') || ' (MMSI ' || mmsi || ')' AS label,
       ts, lat, lon, sog, cog, speed_band
FROM cleaned_fixes JOIN fix_colours USING (fix_id) LEFT JOIN resolve_names USING (mmsi)
