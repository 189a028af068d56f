SELECT cell_no::INTEGER AS cell_no, count(value) AS n_filled, count(*) - count(value) AS n_empty,
       count(*) FILTER (value IN ('Unknown', 'Undefined', 'Unknown value')) AS n_unknown,
       count(DISTINCT value) AS n_distinct, max(length(value))::INTEGER AS max_length
FROM (SELECT unnest(range(1, 27)) AS cell_no, unnest(cell) AS value FROM report_cells)
GROUP BY ALL
