SELECT dr_no, vict_age, age_group FROM incidents
