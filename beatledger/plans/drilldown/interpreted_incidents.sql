SELECT dr_no, date_rptd, area, area_name, crm_cd_desc, mocodes, vict_age, status, lat, lon,
       report_year, age_group, is_solved AS solved, located
FROM incidents
