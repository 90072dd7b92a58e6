SELECT age_group, armed, count(*) AS cases, avg(is_solved::INT) AS solved_rate,
       cases / sum(cases) OVER (PARTITION BY age_group) AS group_share
FROM assaults
GROUP BY age_group, armed
