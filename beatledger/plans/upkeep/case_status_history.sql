WITH effective AS (
    SELECT dr_no, changed_at, withdrawn, CASE WHEN NOT withdrawn THEN status END AS status
    FROM updates
    QUALIFY row_number() OVER (PARTITION BY dr_no, changed_at ORDER BY update_id DESC) = 1
),
starts AS (
    SELECT * FROM effective
    WINDOW in_order AS (PARTITION BY dr_no ORDER BY changed_at)
    QUALIFY withdrawn IS DISTINCT FROM lag(withdrawn) OVER in_order OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT dr_no, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY dr_no ORDER BY changed_at) AS valid_to,
       withdrawn, status
FROM starts
