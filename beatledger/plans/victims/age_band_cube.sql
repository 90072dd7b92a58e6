SELECT grouping(report_year, area_name, age_group)::INT AS summed_over,
       report_year, area_name, age_group, count(*) AS victims
FROM assaults
GROUP BY CUBE (report_year, area_name, age_group)
HAVING count(*) > 0
