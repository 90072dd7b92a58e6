SELECT crm_cd_desc, count(*) AS cases FROM incidents GROUP BY ALL ORDER BY cases DESC, crm_cd_desc NULLS FIRST
