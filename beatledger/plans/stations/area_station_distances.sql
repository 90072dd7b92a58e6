SELECT area_name, division, count(*) AS pair_count, min(km) AS min_km, avg(km) AS mean_km, max(km) AS max_km
FROM incidents JOIN station_distances USING (lat, lon)
GROUP BY ALL
