SELECT CASE WHEN earlier.order_id IS NULL AND later.order_id IS NULL THEN 'none'
            WHEN later.order_id IS NULL THEN 'deleted'
            WHEN earlier.order_id IS NULL THEN 'added'
            WHEN earlier.cancellation = '' AND later.cancellation <> '' THEN 'cancelled'
            WHEN earlier.cancellation <> '' AND later.cancellation = '' THEN 'reinstated'
            WHEN earlier.runner_id IS DISTINCT FROM later.runner_id THEN 'reassigned'
            WHEN (earlier.pickup_time, earlier.distance, earlier.duration) IS DISTINCT FROM
                 (later.pickup_time, later.distance, later.duration) THEN 'remeasured'
            ELSE 'none' END AS effect,
       count(*) AS orders,
       sum(coalesce(later.distance, 0) - coalesce(earlier.distance, 0))::DECIMAL(18, 2)
           AS km_change,
       (km_change * 0.3)::DECIMAL(20, 3) AS pay_change
FROM (SELECT DISTINCT order_id FROM runner_order_changes)
LEFT JOIN runs AS earlier USING (order_id)
LEFT JOIN corrected_runs AS later USING (order_id)
GROUP BY effect
