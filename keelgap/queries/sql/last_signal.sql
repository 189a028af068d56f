SELECT m.mmsi, fix_id, m.ts, lat, lon, sog
FROM moving_fixes m JOIN fix_history USING (fix_id)
WHERE is_last_signal = 1
