WITH pauses AS (
    SELECT *, reported_at - lag(reported_at) OVER (PARTITION BY lat, lon ORDER BY reported_at) AS pause
    FROM incidents
    WHERE source_table = 'incidents_2020s' AND located AND reported_at IS NOT NULL AND dr_no IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 7 DAY) OVER (PARTITION BY lat, lon ORDER BY reported_at) AS episode
    FROM pauses
)
SELECT lat, lon, min(reported_at) AS first_at, max(reported_at) AS last_at, count(DISTINCT dr_no) AS incidents
FROM numbered
GROUP BY lat, lon, episode
HAVING count(DISTINCT dr_no) >= 2
