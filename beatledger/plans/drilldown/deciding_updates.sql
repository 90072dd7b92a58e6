SELECT dr_no, changed_at, update_id, withdrawn, CASE WHEN NOT withdrawn THEN status END AS status FROM last_updates
