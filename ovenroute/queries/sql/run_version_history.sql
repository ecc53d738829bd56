SELECT order_id, (row_number() OVER in_turn)::INTEGER AS version, change_id,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to,
       coalesce(change_type = 'delete', false) AS deleted,
       CASE WHEN NOT deleted THEN runner_id END AS runner_id,
       CASE WHEN NOT deleted THEN pickup_time END AS pickup_time,
       CASE WHEN NOT deleted THEN distance END AS distance,
       CASE WHEN NOT deleted THEN duration END AS duration,
       CASE WHEN NOT deleted THEN cancellation END AS cancellation
FROM dispatch_records
WINDOW in_turn AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
