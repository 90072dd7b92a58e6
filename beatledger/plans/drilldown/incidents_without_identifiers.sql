SELECT area, area_name, crm_cd_desc, mocodes, status FROM raw_incidents
