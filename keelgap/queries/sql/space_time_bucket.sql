SELECT fix_id, mmsi, floor(epoch(ts) / 60)::BIGINT AS time_bin,
       floor((lat - 55.225e0) / 0.01e0)::INTEGER AS cell_lat,
       floor((lon - 14.245e0) / 0.01e0)::INTEGER AS cell_lon
FROM moving_fixes
