WITH taken AS (
    SELECT dr_no, lat, lon, epoch(reported_at)::BIGINT AS t
    FROM incidents WHERE armed AND located AND reported_at IS NOT NULL AND dr_no IS NOT NULL
),
pairs AS (
    SELECT a.dr_no, b.dr_no AS forerunner, a.t - b.t AS gap
    FROM taken a JOIN taken b ON b.t < a.t AND b.t >= a.t - 14 * 86400
    WHERE a.dr_no <> b.dr_no
      AND sin(radians(b.lat - a.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 <= sin(0.2 / 12742) ^ 2
)
SELECT dr_no, count(DISTINCT forerunner) AS forerunners, min(gap) AS min_gap_seconds
FROM (SELECT DISTINCT dr_no FROM taken) LEFT JOIN pairs USING (dr_no)
GROUP BY dr_no
