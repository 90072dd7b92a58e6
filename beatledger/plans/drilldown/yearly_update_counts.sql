SELECT year(changed_at)::INT AS change_year, change_type, count(DISTINCT update_id) AS updates
FROM case_updates
GROUP BY ALL
