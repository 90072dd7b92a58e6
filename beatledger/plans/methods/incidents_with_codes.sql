SELECT dr_no, date_rptd, area_name, mocodes FROM incidents WHERE armed
