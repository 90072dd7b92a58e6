SELECT dr_no, date_rptd, reported_at FROM incidents
