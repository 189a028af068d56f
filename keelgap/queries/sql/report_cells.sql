-- Each report line with its 26 cells as a list.
SELECT file_name, line_no, line,
       [nullif(regexp_replace(raw[n], '^"(.*)"$', '\1'), '') FOR n IN range(1, 27)] AS cell
FROM (SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS raw FROM report_lines)
WHERE line_no > 1 AND regexp_matches(line, '[^\x00-\x20]')
