WITH responding AS (
    SELECT * FROM incident_surroundings
    WHERE delay >= 0 AND dist_m <= 1000
      AND regexp_matches(upper(name), 'RESCUE|KBV|SVITZER|PILOT|SAR'))
SELECT incident_id, first(mmsi ORDER BY delay, fix_id) AS responder_mmsi,
       min(delay) AS response_sec, count(DISTINCT mmsi) AS n_responders
FROM incidents LEFT JOIN responding USING (incident_id)
GROUP BY ALL
