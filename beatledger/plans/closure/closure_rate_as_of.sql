WITH states AS (
    SELECT report_year, area_name, horizon_days, withdrawn, coalesce(closes, is_solved) AS solved
    FROM (SELECT *, row_number() OVER () AS row_id FROM incidents WHERE reported_at IS NOT NULL) i
    CROSS JOIN (VALUES (30), (90), (365)) horizons(horizon_days)
    LEFT JOIN updates u ON u.dr_no = i.dr_no AND changed_at <= reported_at + to_days(horizon_days)
    QUALIFY row_number() OVER (PARTITION BY row_id, horizon_days ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT report_year, area_name, horizon_days, count(*) AS cases, avg(solved::INT) AS solved_rate
FROM states
WHERE withdrawn IS NOT TRUE
GROUP BY ALL
