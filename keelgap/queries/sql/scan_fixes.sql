SELECT cell[1] AS ts, cell[2] AS mobile_type, cell[3] AS mmsi, cell[4] AS lat, cell[5] AS lon,
       cell[6] AS nav_status, cell[8] AS sog, cell[9] AS cog, cell[10] AS heading,
       cell[13] AS name, cell[14] AS ship_type
FROM report_cells
