SELECT file_name, column_no::INT AS column_no, column_name,
       CASE count(text) WHEN 0 THEN 'string'
                        WHEN count(try_cast(whole AS INT)) THEN 'int'
                        WHEN count(whole) THEN 'bigint'
                        WHEN count(number) THEN 'double'
                        ELSE 'string'
       END AS inferred_type,
       count(text) AS filled_count
FROM (SELECT file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name FROM headers)
LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
