WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY round(income_per_person, 6), zip_code) - 1 AS place, count(*) OVER () AS n
    FROM zones
    WHERE population IS NOT NULL AND income_per_person IS NOT NULL
)
SELECT (10 * place // n + 1)::INT AS decile, count(*) AS zip_count,
       sum(population)::BIGINT AS population, sum(incidents)::BIGINT AS incidents,
       1000 * sum(incidents) / sum(population) AS incidents_per_1000,
       sum(solved) / nullif(sum(incidents), 0) AS solved_rate
FROM numbered
GROUP BY decile
