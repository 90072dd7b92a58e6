SELECT report_year, age_group, count(*) AS victims FROM assaults GROUP BY ALL
