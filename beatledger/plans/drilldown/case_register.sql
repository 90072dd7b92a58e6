SELECT area_name, dr_no, date_rptd, status FROM raw_incidents
