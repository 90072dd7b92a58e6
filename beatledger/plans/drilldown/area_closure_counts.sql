SELECT report_year, area_name, cases, solved FROM area_years
