SELECT file_name, line_no,
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN mmsi IS NULL OR mmsi <= 0 THEN 'bad_mmsi'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            WHEN lat = 0 AND lon = 0 THEN 'null_island'
            WHEN mobile_type NOT IN ('Class A', 'Class B') THEN 'not_a_ship' END AS reason,
       line
FROM parse_fixes JOIN report_lines USING (file_name, line_no)
WHERE reason IS NOT NULL
