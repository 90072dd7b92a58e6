SELECT area_name, status, count(*) AS cases FROM incidents GROUP BY ALL
