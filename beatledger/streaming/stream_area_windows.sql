SELECT (date_trunc('week', reported_at) - to_weeks(weeks_back::INT))::DATE AS window_start, area_name,
       count(*) AS incidents, count(*) FILTER (armed) AS weapon_incidents
FROM incidents, range(4) back(weeks_back)
WHERE source_table = 'incidents_2020s' AND reported_at IS NOT NULL
GROUP BY ALL
