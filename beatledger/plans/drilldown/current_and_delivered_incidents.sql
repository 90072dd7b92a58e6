SELECT * FROM incidents_2020s UNION ALL BY NAME SELECT * EXCLUDE (line_no) FROM records
