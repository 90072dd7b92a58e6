SELECT area_name, report_year, cases,
       row_number() OVER (PARTITION BY area_name ORDER BY cases DESC, report_year NULLS FIRST)::INT AS place
FROM area_years
