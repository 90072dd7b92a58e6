SELECT DISTINCT update_id, reported_at, dr_no, floor(epoch(changed_at - reported_at))::BIGINT AS seconds_to_close
FROM incidents JOIN updates USING (dr_no)
WHERE source_table = 'incidents_2020s' AND closes AND changed_at BETWEEN reported_at AND reported_at + INTERVAL 30 DAY
