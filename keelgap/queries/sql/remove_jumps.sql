SELECT f.* FROM filter_valid f JOIN implied_speed USING (fix_id) WHERE NOT is_jump
