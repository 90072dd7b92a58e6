WITH compared AS (
    SELECT file_name,
           coalesce(header, []) AS names,
           split('DR_NO,Date Rptd,AREA,AREA NAME,Crm Cd Desc,Mocodes,Vict Age,Status,LAT,LON', ',') AS standard
    FROM headers
),
repaired AS (SELECT *, [lower(trim(n)) FOR n IN names] AS found, [lower(n) FOR n IN standard] AS wanted FROM compared)
SELECT file_name,
       CASE WHEN names = standard THEN 'position'
            WHEN list_sort(names) = list_sort(standard) THEN 'name'
            WHEN list_sort(found) = list_sort(wanted) THEN 'repair'
            ELSE 'mismatch'
       END AS verdict,
       list_sort([n FOR n IN wanted IF NOT list_contains(found, n)]) AS missing_columns,
       list_sort(list_distinct([n FOR n IN found IF NOT list_contains(wanted, n)])) AS extra_columns,
       (SELECT count(*) FROM data_lines d WHERE d.file_name = repaired.file_name) AS data_lines
FROM repaired
