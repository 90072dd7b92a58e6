WITH catchments AS (
    SELECT zip_code, division FROM centres JOIN station_distances USING (lat, lon)
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY km, division NULLS FIRST) = 1
)
SELECT division, count(*) AS zip_count, coalesce(sum(population), 0)::BIGINT AS population,
       sum(population * income_per_person) / sum(population) FILTER (income_per_person IS NOT NULL) AS income_per_person
FROM catchments LEFT JOIN profiles USING (zip_code)
GROUP BY division
