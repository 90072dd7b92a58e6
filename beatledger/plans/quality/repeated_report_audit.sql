WITH reports AS (
    SELECT dr_no, count(*) AS row_count, count(DISTINCT source_table) = 2 AS in_both_tables,
           count(DISTINCT (date_rptd, area, area_name, crm_cd_desc, mocodes, vict_age, status, lat, lon)) AS distinct_rows,
           count(DISTINCT [COLUMNS(* EXCLUDE (dr_no, source_table))]) > 1
    FROM raw_incidents
    WHERE dr_no IS NOT NULL
    GROUP BY dr_no
)
SELECT dr_no, row_count, distinct_rows, in_both_tables,
       list_where(
           ['date_rptd', 'area', 'area_name', 'crm_cd_desc', 'mocodes', 'vict_age', 'status', 'lat', 'lon'],
           [date_rptd, area, area_name, crm_cd_desc, mocodes, vict_age, status, lat, lon]
       ) AS differing_columns
FROM reports
WHERE row_count > 1
