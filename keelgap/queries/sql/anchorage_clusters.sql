WITH RECURSIVE berths AS (
    SELECT DISTINCT floor(lat * 200)::INTEGER AS y, floor(lon * 200)::INTEGER AS x, mmsi
    FROM filter_valid WHERE sog < 1),
dense AS (SELECT y, x, count(*) AS n_vessels FROM berths GROUP BY ALL HAVING n_vessels >= 2),
reached AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT d.y, d.x, origin
    FROM reached r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
    WHERE origin < [d.y, d.x]),
cells AS (SELECT y, x, min(origin) AS first_cell FROM reached GROUP BY ALL),
totals AS (
    SELECT first_cell, count(DISTINCT (y, x)) AS n_cells, count(DISTINCT mmsi) AS n_still
    FROM cells JOIN berths USING (y, x) GROUP BY ALL)
SELECT y AS cell_lat, x AS cell_lon, n_vessels, first_cell[1] AS cluster_lat,
       first_cell[2] AS cluster_lon, n_cells AS cluster_cells, n_still AS cluster_vessels
FROM dense JOIN cells USING (y, x) JOIN totals USING (first_cell)
