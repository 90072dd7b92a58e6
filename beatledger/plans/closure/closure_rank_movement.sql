WITH ranking AS (
    SELECT report_year, area_name, solved_rate,
           rank() OVER (PARTITION BY report_year ORDER BY solved_rate DESC)::INT AS rate_rank
    FROM area_years
    WHERE report_year IS NOT NULL AND area_name IS NOT NULL
)
SELECT r.*, p.solved_rate AS previous_rate, p.rate_rank - r.rate_rank AS places_gained
FROM ranking r LEFT JOIN ranking p ON p.area_name = r.area_name AND p.report_year = r.report_year - 1
