SELECT area, count(*) AS cases, avg(is_solved::INT) AS solved_rate FROM incidents GROUP BY area
