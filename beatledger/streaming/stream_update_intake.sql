SELECT DISTINCT update_id, dr_no, floor(epoch(published_at - changed_at))::BIGINT AS delay_seconds,
       CASE WHEN dr_no IS NULL OR changed_at IS NULL THEN 'invalid'
            WHEN delay_seconds > 604800 THEN 'late'
            ELSE 'on_time'
       END AS route
FROM case_updates
