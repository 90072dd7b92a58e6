WITH pairs AS (
    SELECT code_a, code_b, count(*) AS together
    FROM (SELECT code_a, unnest(tokens) AS code_b FROM (SELECT unnest(tokens) AS code_a, tokens FROM incidents))
    GROUP BY ALL
),
singles AS (SELECT code_a AS code, together AS n FROM pairs WHERE code_a = code_b)
SELECT code_a, code_b, together, a.n AS rows_a, b.n AS rows_b,
       together * (SELECT count(*) FROM incidents WHERE len(tokens) > 0) / (a.n * b.n) AS lift
FROM pairs JOIN singles a ON a.code = code_a JOIN singles b ON b.code = code_b
WHERE code_a < code_b AND together >= 5
