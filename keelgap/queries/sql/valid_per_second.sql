SELECT * FROM filter_valid
QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY fix_id) = 1
