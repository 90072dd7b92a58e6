SELECT area_name, avg(km) AS mean_km, count(*) AS incidents FROM nearest_station_rows GROUP BY area_name
