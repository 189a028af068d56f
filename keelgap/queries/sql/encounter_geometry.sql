SELECT mmsi_a, mmsi_b, round(180 - abs(180 - abs(a.cog - b.cog)), 2) AS angle_deg,
       CASE WHEN angle_deg IS NULL THEN 'unknown' WHEN angle_deg >= 165 THEN 'head_on'
            WHEN angle_deg <= 15 THEN 'same_way' ELSE 'crossing' END AS situation,
       round(sqrt(pow(a.east - b.east, 2) + pow(a.north - b.north, 2)) * 3600 / 1852, 3)
           AS relative_knots,
       danger_score
FROM ranked_pairs
LEFT JOIN steered_fixes a ON a.fix_id = fix_id_a
LEFT JOIN steered_fixes b ON b.fix_id = fix_id_b
