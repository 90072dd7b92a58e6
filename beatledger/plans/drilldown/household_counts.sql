SELECT zip_code, total_population / nullif(average_household_size, 0) AS households FROM zip_census
