SELECT file_name, count(*) FILTER (NOT malformed) AS loaded_rows, count(*) FILTER (malformed) AS quarantined_rows,
       count(DISTINCT dr_no) AS reports, count(*) FILTER (abs(lat) + abs(lon) > 0) AS located_rows
FROM headers LEFT JOIN data_lines USING (file_name) LEFT JOIN records USING (file_name, line_no)
GROUP BY file_name
