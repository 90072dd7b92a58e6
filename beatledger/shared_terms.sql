-- The terms that every statement may use; this text is put in front of each.
WITH codebook AS (
    SELECT trim(split_part(code_line, ' ', 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS mo_code,
           CASE WHEN contains(code_line, ' ') THEN substr(code_line, strpos(code_line, ' ') + 1) END AS description,
           coalesce(regexp_matches(lower(description), 'gun|weapon'), false) AS is_weapon
    FROM mo_codes
    WHERE mo_code <> ''
),
raw_incidents AS (
    SELECT *, 'incidents_2010s' AS source_table FROM incidents_2010s
    UNION ALL
    SELECT *, 'incidents_2020s' FROM incidents_2020s
),
incidents AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_rptd, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
                THEN try_strptime(upper(date_rptd), '%m/%d/%Y %I:%M:%S %p')
           END AS reported_at,
           year(reported_at)::INT AS report_year,
           coalesce(status NOT IN ('IC', 'CC'), true) AS is_solved,
           coalesce(isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0), false) AS located,
           list_distinct(regexp_extract_all(coalesce(mocodes, ''), '[A-Za-z0-9_]+')) AS tokens,
           coalesce(list_has_any(tokens, (SELECT list(mo_code) FROM codebook WHERE is_weapon)), false) AS armed,
           CASE WHEN vict_age < 18 THEN 'Children < 18'
                WHEN vict_age < 25 THEN 'Young Adults: 18-24'
                WHEN vict_age < 65 THEN 'Adults: 25-64'
                ELSE 'Elderly > 65'
           END AS age_group
    FROM raw_incidents
),
assaults AS (
    SELECT * FROM incidents WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT')
),
area_years AS (
    SELECT report_year,
           area_name,
           count(*) AS cases,
           count(*) FILTER (is_solved) AS solved,
           solved / cases AS solved_rate,
           rank() OVER (PARTITION BY report_year ORDER BY solved_rate DESC)::INT AS rate_rank
    FROM incidents
    GROUP BY report_year, area_name
),
updates AS (
    SELECT DISTINCT *,
           change_type = 'WITHDRAW' AS withdrawn,
           NOT withdrawn AND coalesce(status NOT IN ('IC', 'CC'), true) AS closes
    FROM case_updates
    WHERE dr_no IS NOT NULL AND changed_at IS NOT NULL
),
last_updates AS (
    SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, update_id DESC) = 1
),
first_reports AS (
    SELECT dr_no, reported_at, report_year, area_name, NOT bool_or(is_solved) OVER (PARTITION BY dr_no) AS reported_open
    FROM incidents
    WHERE dr_no IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY reported_at, area_name NULLS FIRST) = 1
),
usable_stations AS (
    SELECT DISTINCT * FROM stations WHERE isfinite(y) AND isfinite(x)
),
centres AS (
    SELECT * FROM zip_centers
    WHERE zip_code IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)
),
station_distances AS (
    SELECT lat, lon, division,
           12742 * asin(sqrt(least(1, abs(
               sin(radians(y - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(y)) * sin(radians(x - lon) / 2) ^ 2
           )))) AS km
    FROM (SELECT lat, lon FROM incidents WHERE located UNION SELECT lat, lon FROM centres), usable_stations
),
nearest_station_rows AS (
    SELECT *
    FROM incidents JOIN (
        SELECT * FROM station_distances
        QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY km, division NULLS FIRST) = 1
    ) USING (lat, lon)
),
weapon_station_totals AS (
    SELECT division, avg(km) AS average_crime_distance, count(*) AS incident_count
    FROM (
        SELECT * FROM nearest_station_rows WHERE armed
        QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY km, division NULLS FIRST) = 1
    )
    GROUP BY division
),
incomes AS (
    SELECT *,
           trim(translate(estimated_median_income, '$,', '')) AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE)
           END AS median_income
    FROM zip_income
),
personal_incomes AS (
    SELECT zip_code AS zip, median_income / average_household_size AS income_per_person
    FROM zip_census JOIN incomes USING (zip_code)
    WHERE average_household_size <> 0
),
profiles AS (
    SELECT zip_code, population, income / household_size AS income_per_person
    FROM (
        SELECT zip_code,
               max(total_population) FILTER (total_population > 0)::BIGINT AS population,
               avg(average_household_size)
                   FILTER (average_household_size > 0 AND isfinite(average_household_size)) AS household_size
        FROM zip_census GROUP BY zip_code
    )
    FULL JOIN (SELECT zip_code, avg(median_income) AS income FROM incomes GROUP BY zip_code) USING (zip_code)
    WHERE zip_code IS NOT NULL
),
nearest_zones AS (
    SELECT p.lat, p.lon, zip_code,
           12742 * asin(sqrt(least(1, abs(
               sin(radians(c.lat - p.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - p.lon) / 2) ^ 2
           )))) AS km
    FROM (SELECT DISTINCT lat, lon FROM incidents WHERE located) p, centres c
    WHERE km <= 10
    QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY km, zip_code) = 1
),
zones AS (
    SELECT zip_code, count(is_solved) AS incidents, count(*) FILTER (is_solved) AS solved, population, income_per_person
    FROM (SELECT DISTINCT zip_code FROM centres)
    LEFT JOIN (SELECT zip_code, is_solved FROM incidents JOIN nearest_zones USING (lat, lon)) USING (zip_code)
    LEFT JOIN profiles USING (zip_code)
    GROUP BY zip_code, population, income_per_person
),
split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
               CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ] END AS fields
    FROM extract_lines
),
headers AS (
    SELECT file_name, line_text AS header_line, fields AS header
    FROM split_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
),
data_lines AS (
    SELECT *, coalesce(len(fields) <> len(header), true) AS malformed
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header_line)
),
cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
           END AS number
    FROM (
        SELECT file_name, line_no, generate_subscripts(header, 1) AS column_no,
               replace(lower(trim(unnest(header))), ' ', '_') AS name, nullif(unnest(fields), '') AS text
        FROM data_lines WHERE NOT malformed
    )
),
records AS (
    SELECT file_name, line_no,
           max(whole) FILTER (name = 'dr_no') AS dr_no,
           max(text) FILTER (name = 'date_rptd') AS date_rptd,
           try_cast(max(whole) FILTER (name = 'area') AS INT) AS area,
           max(text) FILTER (name = 'area_name') AS area_name,
           max(text) FILTER (name = 'crm_cd_desc') AS crm_cd_desc,
           max(text) FILTER (name = 'mocodes') AS mocodes,
           try_cast(max(whole) FILTER (name = 'vict_age') AS INT) AS vict_age,
           max(text) FILTER (name = 'status') AS status,
           max(number) FILTER (name = 'lat') AS lat,
           max(number) FILTER (name = 'lon') AS lon
    FROM (SELECT * FROM cells QUALIFY row_number() OVER (PARTITION BY file_name, line_no, name ORDER BY column_no) = 1)
    GROUP BY file_name, line_no
)
