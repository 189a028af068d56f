SELECT file_name, line_no,
       CASE WHEN regexp_full_match(cell[1], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN to_timestamp(epoch(try_strptime(cell[1], '%d/%m/%Y %H:%M:%S'))) END AS ts,
       cell[2] AS mobile_type,
       CASE WHEN regexp_full_match(cell[3], ' *[+-]?\d+ *') THEN try_cast(cell[3] AS BIGINT) END
           AS mmsi,
       number[4] AS lat, number[5] AS lon, cell[6] AS nav_status, number[8] AS sog,
       number[9] AS cog, cell[10] AS heading, cell[13] AS name, cell[14] AS ship_type
FROM (SELECT *, [CASE WHEN regexp_full_match(c, '[ 0-9.eE+-]+') AND isfinite(try_cast(c AS DOUBLE))
                      THEN try_cast(c AS DOUBLE) END FOR c IN cell[:9]] AS number
      FROM report_cells)
