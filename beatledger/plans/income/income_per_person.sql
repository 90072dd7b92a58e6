SELECT * FROM personal_incomes
