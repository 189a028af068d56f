SELECT output_name, output_name AS path, n_rows, n_vessels
FROM (SELECT 'events', count(*) // 2, count(DISTINCT mmsi)
      FROM (SELECT unnest([mmsi_a, mmsi_b]) AS mmsi FROM top_events)
      UNION ALL SELECT 'points', count(*), count(DISTINCT mmsi) FROM event_tracks
      UNION ALL SELECT 'lines', count(*), count(DISTINCT mmsi) FROM track_lines
      UNION ALL SELECT 'starts', count(*), count(DISTINCT mmsi) FROM track_starts
      UNION ALL SELECT 'voyages', count(*), count(DISTINCT mmsi) FROM voyage_history
      UNION ALL SELECT 'accepted', count(*), count(DISTINCT mmsi)
                FROM parse_fixes ANTI JOIN quarantine_report_lines USING (file_name, line_no)
      UNION ALL SELECT 'rejected', count(*), NULL FROM quarantine_report_lines
     ) AS outputs(output_name, n_rows, n_vessels)
