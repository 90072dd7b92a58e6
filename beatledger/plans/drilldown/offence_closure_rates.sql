SELECT crm_cd_desc, avg(is_solved::INT) AS solved_rate FROM incidents GROUP BY ALL
