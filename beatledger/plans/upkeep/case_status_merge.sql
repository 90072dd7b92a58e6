SELECT dr_no, date_rptd, area_name, CASE WHEN update_id IS NULL THEN i.status ELSE u.status END AS status, update_id
FROM incidents i LEFT JOIN last_updates u USING (dr_no)
WHERE withdrawn IS NOT TRUE
