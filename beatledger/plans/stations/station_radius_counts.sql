WITH near AS (SELECT * FROM incidents JOIN station_distances USING (lat, lon) WHERE km <= 5)
SELECT s.division, radius_km, count(DISTINCT dr_no) AS incidents,
       count(DISTINCT dr_no) FILTER (armed) AS weapon_incidents
FROM (SELECT DISTINCT division FROM usable_stations) s
CROSS JOIN (VALUES (1), (2), (5)) radii(radius_km)
LEFT JOIN near ON near.division IS NOT DISTINCT FROM s.division AND km <= radius_km
GROUP BY ALL
