SELECT area_name, report_year, cases FROM area_years ORDER BY area_name NULLS FIRST, report_year NULLS FIRST
