WITH types AS (
    SELECT mmsi, first(ship_type ORDER BY n DESC, ship_type) AS type
    FROM (SELECT mmsi, ship_type, count(*) AS n FROM cleaned_fixes
          WHERE ship_type <> 'Undefined' GROUP BY ALL)
    GROUP BY mmsi)
SELECT least(coalesce(a.type, 'Undefined'), coalesce(b.type, 'Undefined')) AS type_1,
       greatest(coalesce(a.type, 'Undefined'), coalesce(b.type, 'Undefined')) AS type_2,
       count(*) AS n_pairs, count(*) FILTER (dist_m <= 20) AS n_close,
       avg(danger_score) AS mean_score, max(danger_score) AS max_score
FROM ranked_pairs LEFT JOIN types a ON a.mmsi = mmsi_a LEFT JOIN types b ON b.mmsi = mmsi_b
GROUP BY ALL
