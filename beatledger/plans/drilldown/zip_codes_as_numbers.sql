SELECT zip_code, CASE WHEN regexp_full_match(zip_code, ' *[+-]?\d+ *') THEN try_cast(zip_code AS INT) END AS number,
       number::VARCHAR IS NOT DISTINCT FROM zip_code AS survives
FROM zip_census
