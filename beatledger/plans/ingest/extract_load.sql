SELECT file_name, line_no, malformed, records.* EXCLUDE (file_name, line_no)
FROM data_lines LEFT JOIN records USING (file_name, line_no)
