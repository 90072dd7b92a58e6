SELECT zip_code, regexp_replace(zip_code, '^\s+|\s+$', '', 'g') AS trimmed FROM zip_income WHERE trimmed <> ''
