SELECT dr_no, date_rptd, CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS INT) END AS text_year
FROM (SELECT *, split_part(split_part(date_rptd, ' ', 1), '/', 3) AS field FROM incidents)
WHERE reported_at IS NULL
