SELECT dr_no, division, km AS distance_km
FROM nearest_station_rows
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY km, division NULLS FIRST) = 1
