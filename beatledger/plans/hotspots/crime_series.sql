WITH RECURSIVE taken AS (
    SELECT dr_no, crm_cd_desc, tokens, lat, lon, epoch(reported_at) AS t FROM incidents WHERE located
),
links AS (
    SELECT DISTINCT a.dr_no, b.dr_no AS other
    FROM taken a JOIN taken b ON a.crm_cd_desc = b.crm_cd_desc AND b.t BETWEEN a.t - 14 * 86400 AND a.t + 14 * 86400
    WHERE a.dr_no <> b.dr_no
      AND len(list_intersect(a.tokens, b.tokens)) >= 2
      AND sin(radians(b.lat - a.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 <= sin(0.3 / 12742) ^ 2
),
reached(dr_no, origin) AS (
    SELECT dr_no, dr_no FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (dr_no) WHERE origin < other
)
SELECT dr_no, min(origin) AS series_id, count(*) OVER (PARTITION BY min(origin)) AS series_size
FROM reached
GROUP BY dr_no
