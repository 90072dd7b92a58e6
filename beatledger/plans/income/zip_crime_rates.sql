SELECT zip_code, incidents, population, 1000 * incidents / population AS incidents_per_1000, income_per_person
FROM zones
