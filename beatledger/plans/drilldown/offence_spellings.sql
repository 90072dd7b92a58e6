SELECT lower(crm_cd_desc) AS offence, count(DISTINCT [crm_cd_desc]) AS spellings, count(*) AS cases
FROM incidents
GROUP BY offence
