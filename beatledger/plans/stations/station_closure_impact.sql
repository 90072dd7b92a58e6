WITH distances AS (
    SELECT dr_no, division, min(km) AS km
    FROM incidents JOIN station_distances USING (lat, lon)
    WHERE dr_no IS NOT NULL AND division IS NOT NULL
    GROUP BY ALL
),
choices AS (
    SELECT list(division ORDER BY km, division) AS divisions, list(km ORDER BY km) AS kms FROM distances GROUP BY dr_no
)
SELECT divisions[1] AS division, divisions[2] AS fallback_division, count(*) AS incidents,
       avg(kms[1]) AS mean_km, avg(kms[2]) AS mean_fallback_km
FROM choices
GROUP BY ALL
