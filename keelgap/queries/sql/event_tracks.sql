SELECT incident_id, fix_id, mmsi, label, f.ts, seconds(f.ts) - seconds(i.ts) AS offset_sec,
       f.lat, f.lon, sog, cog, speed_band
FROM incidents i
JOIN labelled_fixes f ON epoch(f.ts) BETWEEN epoch(i.ts) - 600 AND epoch(i.ts) + 600
WHERE mmsi IN (mmsi_a, mmsi_b)
