SELECT 'zone' AS kind, zip_code AS label, lat, lon FROM centres
UNION ALL
SELECT 'station', division, y, x FROM usable_stations
