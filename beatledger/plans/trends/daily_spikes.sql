WITH taken AS (
    SELECT area, reported_at::DATE AS report_date, dr_no
    FROM incidents WHERE reported_at IS NOT NULL AND area IS NOT NULL AND dr_no IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date FROM taken
),
judged AS (
    SELECT area, report_date, count(DISTINCT dr_no) AS n,
           list(n) OVER (PARTITION BY area ORDER BY report_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM (SELECT DISTINCT area FROM taken) CROSS JOIN calendar LEFT JOIN taken USING (area, report_date)
    GROUP BY area, report_date
)
SELECT area, report_date, n AS incidents, list_avg(baseline) AS baseline_mean, list_stddev_pop(baseline) AS baseline_sd
FROM judged
WHERE len(baseline) = 28 AND n >= 3 AND n > baseline_mean + 3 * baseline_sd + 1e-9
