WITH counts AS (
    SELECT report_year, floor(lat * 200)::BIGINT AS cell_y, floor(lon * 200)::BIGINT AS cell_x, count(*) AS n
    FROM incidents WHERE armed AND located AND report_year IS NOT NULL
    GROUP BY ALL
)
SELECT c.report_year,
       row_number() OVER (PARTITION BY c.report_year ORDER BY sum(o.n) DESC, c.n DESC, c.cell_y, c.cell_x)::INT AS place,
       c.cell_y, c.cell_x, c.n AS incidents, sum(o.n)::BIGINT AS block_incidents
FROM counts c JOIN counts o USING (report_year)
WHERE abs(c.cell_y - o.cell_y) <= 1 AND abs(c.cell_x - o.cell_x) <= 1
GROUP BY c.report_year, c.cell_y, c.cell_x, c.n
QUALIFY place <= 50
