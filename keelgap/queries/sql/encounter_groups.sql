WITH RECURSIVE links AS (
    SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS other FROM ranked_pairs),
reached AS (
    SELECT mmsi, mmsi AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (mmsi) WHERE origin < other),
members AS (SELECT mmsi, min(origin) AS group_id FROM reached GROUP BY mmsi),
totals AS (
    SELECT group_id, count(*) AS n_pairs, max(danger_score) AS max_score
    FROM ranked_pairs JOIN members ON mmsi = mmsi_a GROUP BY group_id)
SELECT mmsi, group_id, count(*) OVER (PARTITION BY group_id) AS n_vessels, n_pairs, max_score
FROM members JOIN totals USING (group_id)
