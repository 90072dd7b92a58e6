WITH durations AS (
    SELECT c.dr_no, report_year, area_name, epoch(min(changed_at) - reported_at) / 86400 AS duration
    FROM first_reports c LEFT JOIN updates u ON u.dr_no = c.dr_no AND closes AND changed_at >= reported_at
    GROUP BY c.dr_no, report_year, area_name, reported_at
)
SELECT report_year, area_name, count(*) AS cases, count(duration) AS closed_cases,
       avg(duration) AS mean_days, median(duration) AS median_days
FROM durations
GROUP BY ALL
