WITH uses AS (SELECT unnest(tokens) AS mo_code, is_solved FROM incidents),
defined AS (SELECT mo_code, true AS listed, min(description) AS description FROM codebook GROUP BY mo_code)
SELECT mo_code, listed IS NOT NULL AS in_codebook, description,
       count(is_solved) AS incident_rows, count(*) FILTER (is_solved) AS solved_rows
FROM uses FULL JOIN defined USING (mo_code)
GROUP BY ALL
