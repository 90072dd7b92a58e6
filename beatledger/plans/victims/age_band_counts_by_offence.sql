SELECT crm_cd_desc AS crime_description, age_group, count(*) AS victims FROM assaults GROUP BY ALL
