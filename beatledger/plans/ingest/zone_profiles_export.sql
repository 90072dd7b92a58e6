SELECT zip_code, population, income_per_person FROM profiles
