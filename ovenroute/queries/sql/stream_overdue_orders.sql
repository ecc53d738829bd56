SELECT order_id, order_time, runner_id, pickup_time,
       CASE WHEN runs.order_id IS NULL THEN 'no_run'
            WHEN pickup_time IS NULL THEN 'no_pickup' ELSE 'late_pickup' END AS reason
FROM placed_orders LEFT JOIN runs USING (order_id)
WHERE order_time IS NOT NULL AND coalesce(cancellation, '') = ''
  AND (pickup_time IS NULL OR pickup_time > order_time + INTERVAL 30 MINUTE)
