SELECT *, rank() OVER (PARTITION BY report_year ORDER BY cases DESC)::INT AS volume_rank
FROM (SELECT report_year, crm_cd_desc, count(*) AS cases FROM incidents GROUP BY ALL)
