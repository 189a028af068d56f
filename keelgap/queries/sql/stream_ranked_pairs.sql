SELECT * EXCLUDE (event_rank, fix_id_a, fix_id_b) FROM ranked_pairs
