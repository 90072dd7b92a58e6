WITH taken AS (
    SELECT area, date_trunc('month', reported_at)::DATE AS month_start, armed
    FROM incidents WHERE reported_at IS NOT NULL AND area IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM taken
)
SELECT area, month_start, count(armed) AS incidents, count(*) FILTER (armed) AS weapon_incidents,
       sum(weapon_incidents) OVER recent / nullif(sum(count(armed)) OVER recent, 0) AS trailing_share
FROM (SELECT DISTINCT area FROM taken) CROSS JOIN months LEFT JOIN taken USING (area, month_start)
GROUP BY area, month_start
WINDOW recent AS (PARTITION BY area ORDER BY month_start ROWS 11 PRECEDING)
