SELECT DISTINCT zip_code, community FROM zip_income ORDER BY zip_code NULLS FIRST, community NULLS FIRST
