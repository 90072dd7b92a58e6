SELECT division, count(*) AS incident_count, avg(km) AS mean_km, max(km) AS max_km
FROM (
    SELECT division, 111.195 * (abs(lat - y) + abs(lon - x) * cos(radians(y))) AS km
    FROM incidents, usable_stations
    WHERE located
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY km, division NULLS FIRST) = 1
)
GROUP BY division
