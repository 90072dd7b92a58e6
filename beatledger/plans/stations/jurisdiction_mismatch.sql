SELECT area_name, division, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY area_name) AS area_share,
       coalesce(upper(trim(area_name)) = upper(trim(division)), false) AS same_name
FROM nearest_station_rows
GROUP BY area_name, division
