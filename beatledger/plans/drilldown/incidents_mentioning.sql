SELECT dr_no, crm_cd_desc FROM incidents WHERE regexp_matches(crm_cd_desc, 'school|minor', 'i')
