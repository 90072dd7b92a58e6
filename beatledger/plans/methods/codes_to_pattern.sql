SELECT '\b(' || string_agg(mo_code, '|' ORDER BY mo_code) || ')\b' AS search_pattern,
       count(*) AS code_count,
       (SELECT count(*) FROM incidents WHERE armed) AS matching_rows
FROM (SELECT DISTINCT mo_code FROM codebook WHERE is_weapon AND regexp_full_match(mo_code, '[A-Za-z0-9_]+'))
