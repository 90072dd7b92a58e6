SELECT report_year, area_name, cases, rank() OVER (PARTITION BY report_year ORDER BY cases DESC)::INT AS volume_rank
FROM area_years
