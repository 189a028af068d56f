SELECT * EXCLUDE (file_name, line_no) FROM parse_fixes
