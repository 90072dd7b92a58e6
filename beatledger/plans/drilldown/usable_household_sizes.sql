SELECT zip_code, average_household_size FROM zip_census WHERE average_household_size <> 0
