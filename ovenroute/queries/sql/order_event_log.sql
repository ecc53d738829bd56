SELECT order_id, 'placed' AS event, order_time AS event_time, NULL::BIGINT AS runner_id
FROM placed_orders
WHERE order_time IS NOT NULL
UNION ALL
SELECT order_id, 'picked_up', pickup_time, runner_id FROM runs WHERE pickup_time IS NOT NULL
UNION ALL
SELECT order_id, 'delivered', pickup_time + to_seconds(floor(duration * 60)::BIGINT), runner_id
FROM runs
WHERE cancellation = '' AND pickup_time IS NOT NULL AND duration IS NOT NULL
