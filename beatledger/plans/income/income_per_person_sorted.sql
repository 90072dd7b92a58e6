SELECT * FROM personal_incomes ORDER BY zip
