SELECT area, area_name, count(*) AS cases FROM incidents GROUP BY ALL
