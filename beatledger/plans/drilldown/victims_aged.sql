SELECT dr_no, crm_cd_desc, vict_age FROM incidents WHERE vict_age >= 18 AND vict_age <= 24
