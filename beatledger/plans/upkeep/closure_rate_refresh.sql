SELECT report_year, area_name, count(*) AS cases, count(*) FILTER (is_solved) AS solved, solved / cases AS solved_rate,
       rank() OVER (PARTITION BY report_year ORDER BY solved_rate DESC)::INT AS rate_rank
FROM incidents i
WHERE source_table = 'incidents_2020s' OR NOT EXISTS (FROM incidents_2020s later WHERE later.dr_no = i.dr_no)
GROUP BY report_year, area_name
