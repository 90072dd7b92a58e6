SELECT report_year, area_name, count(*) AS cases, count(*) FILTER (is_solved) AS solved,
       sum(expectation) AS expected_solved, solved / nullif(expected_solved, 0) AS solved_ratio
FROM (SELECT *, avg(is_solved::INT) OVER (PARTITION BY report_year, crm_cd_desc) AS expectation FROM incidents)
WHERE report_year IS NOT NULL
GROUP BY report_year, area_name
