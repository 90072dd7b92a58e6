SELECT dr_no, division, km AS distance_km
FROM incidents JOIN station_distances USING (lat, lon)
WHERE upper(trim(area_name)) = upper(trim(division))
