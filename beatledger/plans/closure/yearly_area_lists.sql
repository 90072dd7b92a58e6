SELECT report_year, count(*)::INT AS area_count,
       list({area_name: area_name, solved_rate: solved_rate} ORDER BY solved_rate DESC, area_name NULLS FIRST) AS areas
FROM area_years
GROUP BY report_year
