WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(reported_at)), max(reported_at), INTERVAL 1 MONTH)) AS start
    FROM first_reports
),
month_ends AS (SELECT *, start + INTERVAL 1 MONTH AS stop FROM first_reports, months)
SELECT area_name, start::DATE AS month_start,
       count(*) FILTER (reported_at < stop AND coalesce(NOT withdrawn AND NOT closes, reported_open)) AS open_cases
FROM month_ends m ASOF LEFT JOIN (
    SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY dr_no, changed_at ORDER BY update_id DESC) = 1
) u ON u.dr_no = m.dr_no AND stop > changed_at
GROUP BY ALL
