WITH RECURSIVE positions AS (
    SELECT row_number() OVER (ORDER BY lat, lon) AS id, lat, lon, count(*) AS n
    FROM incidents WHERE armed AND located
    GROUP BY lat, lon
),
near AS (
    SELECT a.id, b.id AS other, b.n
    FROM positions a JOIN positions b ON sin(radians(b.lat)) BETWEEN sin(radians(a.lat)) - 4e-5 AND sin(radians(a.lat)) + 4e-5
    WHERE sin(radians(b.lat - a.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 <= sin(0.2 / 12742) ^ 2
),
cores AS (SELECT id FROM near GROUP BY id HAVING sum(n) >= greatest(5, (SELECT sum(n) FROM positions) / 1000)),
near_cores AS (SELECT * FROM near WHERE other IN (FROM cores)),
reached(id, origin) AS (
    SELECT id, id FROM cores
    UNION
    SELECT other, origin FROM reached JOIN near_cores USING (id) WHERE origin < other
),
clusters AS (SELECT id, dense_rank() OVER (ORDER BY min(origin)) AS cluster_no FROM reached GROUP BY id)
SELECT lat, lon, n AS incidents, p.id IN (FROM cores) AS is_core, cluster_no
FROM positions p
LEFT JOIN (SELECT id, min(other) AS smallest_core FROM near_cores GROUP BY id) USING (id)
LEFT JOIN clusters ON clusters.id = smallest_core
