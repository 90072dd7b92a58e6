SELECT zip_code, average_household_size, median_income FROM zip_census JOIN incomes USING (zip_code)
