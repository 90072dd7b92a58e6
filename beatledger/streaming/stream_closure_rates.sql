SELECT report_year, area_name, count(*) AS cases, count(*) FILTER (coalesce(closes, is_solved)) / cases AS solved_rate,
       rank() OVER (PARTITION BY report_year ORDER BY solved_rate DESC)::INT AS rate_rank
FROM incidents LEFT JOIN last_updates USING (dr_no)
WHERE withdrawn IS NOT TRUE
GROUP BY report_year, area_name
