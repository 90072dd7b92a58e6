WITH sets AS (
    SELECT row_number() OVER () AS set_no, dr_no, area, is_solved, tokens
    FROM incidents WHERE dr_no IS NOT NULL AND len(tokens) >= 4
),
members AS MATERIALIZED (SELECT *, len(tokens) AS n, unnest(tokens) AS token FROM sets),
pairs AS (
    SELECT o.dr_no, s.dr_no AS match_dr_no, count(*) AS shared, o.n + s.n - count(*) AS either
    FROM members o JOIN members s USING (area, token)
    WHERE NOT o.is_solved AND s.is_solved AND o.dr_no <> s.dr_no
    GROUP BY o.set_no, s.set_no, o.dr_no, s.dr_no, o.n, s.n
)
SELECT dr_no, match_dr_no, shared / either AS similarity
FROM pairs
WHERE shared * 10 >= either * 7
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY similarity DESC, match_dr_no) = 1
