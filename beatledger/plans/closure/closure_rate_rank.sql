SELECT report_year, area_name, solved_rate, rate_rank FROM area_years
