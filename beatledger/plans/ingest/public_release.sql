WITH taken AS (
    SELECT *, if(count(DISTINCT dr_no) OVER (PARTITION BY crm_cd_desc) >= 5, crm_cd_desc, NULL) AS offence
    FROM incidents WHERE located AND reported_at IS NOT NULL AND dr_no IS NOT NULL
), by_month AS (
    SELECT *, count(DISTINCT dr_no) OVER (
        PARTITION BY date_trunc('month', reported_at), floor(lat * 100), floor(lon * 100), age_group) >= 5 AS finest
    FROM taken
), by_year AS (
    SELECT *, finest OR count(DISTINCT dr_no) OVER (
        PARTITION BY finest, report_year, floor(lat * 100), floor(lon * 100), age_group) >= 5 AS fine
    FROM by_month
)
SELECT (3 - fine::INT - finest::INT)::INT AS detail_level,
       make_date(report_year, if(finest, month(reported_at), 1), 1) AS period_start,
       floor(lat * if(fine, 100, 10))::BIGINT AS cell_y,
       floor(lon * if(fine, 100, 10))::BIGINT AS cell_x,
       age_group, offence, is_solved AS solved
FROM by_year
QUALIFY fine OR count(DISTINCT dr_no) OVER (PARTITION BY fine, report_year, floor(lat * 10), floor(lon * 10), age_group) >= 5
