WITH checked AS (
    SELECT source_table, list_distinct([
        CASE WHEN dr_no IS NULL THEN 'missing_id' END,
        CASE WHEN reported_at IS NULL THEN 'bad_date' END,
        CASE WHEN source_table = 'incidents_2010s' AND report_year NOT BETWEEN 2010 AND 2019 THEN 'wrong_period' END,
        CASE WHEN source_table = 'incidents_2020s' AND report_year NOT BETWEEN 2020 AND 2025 THEN 'wrong_period' END,
        CASE WHEN replace(coalesce(area_name, ''), ' ', '') = '' THEN 'missing_area' END,
        CASE WHEN coalesce(vict_age, -1) NOT BETWEEN 0 AND 110 THEN 'bad_age' END,
        CASE WHEN coalesce(status, '') NOT IN ('IC', 'CC', 'AA', 'AO', 'JA', 'JO') THEN 'unknown_status' END,
        CASE WHEN NOT located THEN 'unlocated' END
    ]) AS failed
    FROM incidents
)
SELECT source_table, rule_name,
       count(*) FILTER (list_contains(failed, rule_name) OR rule_name = 'any' AND len(failed) > 0) AS failed_rows,
       count(failed) AS total_rows
FROM unnest(['incidents_2010s', 'incidents_2020s']) periods(source_table)
CROSS JOIN unnest([
    'missing_id', 'bad_date', 'wrong_period', 'missing_area', 'bad_age', 'unknown_status', 'unlocated', 'any'
]) rules(rule_name)
LEFT JOIN checked USING (source_table)
GROUP BY source_table, rule_name
