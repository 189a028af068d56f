SELECT s.* EXCLUDE (ts_a, ts_b, fix_id_a, fix_id_b)
FROM scored_pairs s SEMI JOIN best_per_pair USING (fix_id_a, fix_id_b)
