SELECT report_year, area_name, solved_rate,
       row_number() OVER (PARTITION BY report_year ORDER BY solved_rate DESC, area_name NULLS FIRST)::INT AS place
FROM area_years
