SELECT min(fix_id) AS fix_id, * EXCLUDE (fix_id), count(*) AS n_copies FROM fixes GROUP BY ALL
