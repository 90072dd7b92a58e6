SELECT * FROM weapon_station_totals
