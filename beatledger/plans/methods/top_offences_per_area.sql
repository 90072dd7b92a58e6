WITH counts AS (
    SELECT report_year, area_name, crm_cd_desc, count(*) AS n
    FROM incidents
    WHERE report_year IS NOT NULL AND area_name IS NOT NULL AND crm_cd_desc IS NOT NULL
    GROUP BY ALL
)
SELECT report_year, area_name,
       row_number() OVER (PARTITION BY report_year, area_name ORDER BY n DESC, crm_cd_desc)::INT AS place,
       crm_cd_desc,
       n AS incidents,
       n / sum(n) OVER (PARTITION BY report_year, area_name) AS area_share,
       area_share * sum(n) OVER (PARTITION BY report_year)
           / sum(n) OVER (PARTITION BY report_year, crm_cd_desc) AS location_quotient
FROM counts
QUALIFY place <= 5
