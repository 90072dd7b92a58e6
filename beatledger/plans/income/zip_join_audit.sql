WITH census AS (
    SELECT zip_code, count(*) AS n, count(*) FILTER (average_household_size <> 0) AS usable FROM zip_census GROUP BY ALL
),
income AS (SELECT zip_code, count(*) AS n, count(median_income) AS usable FROM incomes GROUP BY ALL)
SELECT coalesce(c.zip_code, i.zip_code) AS zip_code,
       coalesce(c.n, 0) AS census_rows,
       coalesce(i.n, 0) AS income_rows,
       CASE WHEN c.zip_code IS NULL AND i.zip_code IS NULL THEN 'null_zip'
            WHEN c.n IS NULL THEN 'no_census_row'
            WHEN i.n IS NULL THEN 'no_income_row'
            WHEN c.n * i.n > 1 THEN 'repeated'
            WHEN c.usable = 0 THEN 'no_household_size'
            WHEN i.usable = 0 THEN 'unreadable_income'
            ELSE 'ok'
       END AS finding,
       (SELECT count(*) FROM personal_incomes WHERE zip = c.zip_code) AS report_rows
FROM census c FULL JOIN income i ON c.zip_code IS NOT DISTINCT FROM i.zip_code
