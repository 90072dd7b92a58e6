WITH taken AS (
    SELECT area, isodow(reported_at) AS weekday_no, hour(reported_at) AS hour_no, reported_at
    FROM incidents WHERE reported_at::TIME <> '00:00:00' AND area IS NOT NULL
)
SELECT area, weekday_no::INT AS weekday_no, hour_no::INT AS hour_no, count(reported_at) AS incidents,
       count(reported_at) / sum(count(reported_at)) OVER (PARTITION BY area) AS area_share
FROM (SELECT DISTINCT area FROM taken) CROSS JOIN range(1, 8) d(weekday_no) CROSS JOIN range(24) h(hour_no)
LEFT JOIN taken USING (area, weekday_no, hour_no)
GROUP BY area, weekday_no, hour_no
