SELECT mmsi_a, mmsi_b, mmsi, start_ts, start_lat, start_lon FROM track_lines
