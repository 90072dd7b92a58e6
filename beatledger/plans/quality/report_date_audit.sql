SELECT source_table, report_year AS strict_year,
       CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS INT) END AS text_year,
       count(*) AS row_count, min(reported_at) AS first_at, max(reported_at) AS last_at
FROM (SELECT *, split_part(split_part(date_rptd, ' ', 1), '/', 3) AS field FROM incidents)
GROUP BY ALL
