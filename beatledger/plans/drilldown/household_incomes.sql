SELECT zip_code, estimated_median_income, median_income FROM incomes
