WITH RECURSIVE baskets AS (SELECT tokens, is_solved, count(*) OVER () AS n FROM incidents WHERE len(tokens) > 0),
held AS (
    SELECT []::VARCHAR[] AS codes, * FROM baskets
    UNION ALL
    SELECT list_append(codes, code), tokens, is_solved, n
    FROM (SELECT *, unnest(tokens) AS code FROM held WHERE len(codes) < 5)
    WHERE code > coalesce(codes[-1], '')
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= greatest(5, n / 10000)
)
SELECT array_to_string(codes, ' ') AS code_set, len(codes)::INT AS set_size, count(*) AS support_rows,
       avg(is_solved::INT) AS solved_rate
FROM held
WHERE len(codes) >= 2
GROUP BY codes
