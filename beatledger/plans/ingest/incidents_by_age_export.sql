SELECT row_number() OVER (ORDER BY vict_age DESC NULLS LAST, dr_no NULLS FIRST) AS row_no, vict_age, dr_no
FROM incidents
