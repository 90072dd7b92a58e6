SELECT dr_no, source_table, reported_at, count(*) OVER (PARTITION BY dr_no) AS versions,
       area, area_name, crm_cd_desc, mocodes, vict_age, status, lat, lon
FROM incidents
WHERE dr_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dr_no
    ORDER BY source_table DESC, reported_at DESC, area DESC, area_name DESC, crm_cd_desc DESC,
             mocodes DESC, vict_age DESC, status DESC, lat DESC, lon DESC
) = 1
