SELECT age_group, count(*) AS victims FROM assaults GROUP BY age_group
