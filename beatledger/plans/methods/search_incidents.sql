SELECT dr_no, date_rptd, area_name, crm_cd_desc
FROM incidents
WHERE regexp_matches(crm_cd_desc, '(ASSAULT|HOLD-UP)[^\r\n]*(STREET|TRANSIT)')
