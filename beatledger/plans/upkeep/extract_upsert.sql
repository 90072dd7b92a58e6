WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no) FROM records WHERE dr_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS origin FROM incidents_2020s ANTI JOIN winners USING (dr_no)
UNION ALL
SELECT *, CASE WHEN dr_no IN (SELECT dr_no FROM incidents_2020s) THEN 'replaced' ELSE 'inserted' END FROM winners
