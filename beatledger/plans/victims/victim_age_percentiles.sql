SELECT crm_cd_desc, count(age) AS known_ages, count(*) - count(age) AS unknown_ages, avg(age) AS mean_age,
       quantile_disc(age, 0.25) AS p25, quantile_disc(age, 0.5) AS p50, quantile_disc(age, 0.9) AS p90
FROM (SELECT crm_cd_desc, CASE WHEN vict_age BETWEEN 1 AND 110 THEN vict_age END AS age FROM incidents)
GROUP BY crm_cd_desc
