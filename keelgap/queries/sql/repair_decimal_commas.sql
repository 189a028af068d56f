SELECT file_name, line_no, ts, mmsi, coalesce(fixed[4], lat) AS lat, coalesce(fixed[5], lon) AS lon,
       coalesce(fixed[8], sog) AS sog, coalesce(fixed[9], cog) AS cog
FROM (SELECT *, [CASE WHEN regexp_full_match(c, '-?\d+,\d+')
                      THEN try_cast(replace(c, ',', '.') AS DOUBLE) END FOR c IN cell[:9]] AS fixed
      FROM report_cells)
JOIN parse_fixes USING (file_name, line_no)
WHERE coalesce(fixed[4], fixed[5], fixed[8], fixed[9]) IS NOT NULL
