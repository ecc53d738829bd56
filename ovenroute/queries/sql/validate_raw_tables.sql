SELECT 'line_incomplete' AS check_name, count(*) AS failures FROM lines
WHERE order_id IS NULL OR customer_id IS NULL OR pizza_id IS NULL OR order_time IS NULL
UNION ALL
SELECT 'line_unknown_pizza', count(pizza_id) FROM lines ANTI JOIN pizza_names USING (pizza_id)
UNION ALL
SELECT 'line_unknown_topping', count(DISTINCT line_number)
FROM listed_toppings ANTI JOIN pizza_toppings USING (topping_id)
UNION ALL
SELECT 'order_conflict', count(order_id) FROM (
    SELECT order_id FROM lines GROUP BY order_id
    HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_time) > 1
)
UNION ALL
SELECT 'order_without_run', count(*) FROM placed_orders ANTI JOIN runs USING (order_id)
UNION ALL
SELECT 'run_without_lines', count(*) FROM runs ANTI JOIN placed_orders USING (order_id)
UNION ALL
SELECT 'run_copied', count(*)
FROM (SELECT order_id FROM runner_orders GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'run_unknown_runner', count(*) FROM runs ANTI JOIN runners USING (runner_id)
UNION ALL
SELECT 'run_unreadable', count(DISTINCT order_id)
FROM runs JOIN runner_orders AS typed USING (order_id)
WHERE typed.pickup_time <> '' AND runs.pickup_time IS NULL
   OR typed.distance <> '' AND runs.distance IS NULL
   OR typed.duration <> '' AND runs.duration IS NULL
UNION ALL
SELECT 'run_early_pickup', count(*) FROM runs JOIN placed_orders USING (order_id)
WHERE pickup_time < order_time
UNION ALL
SELECT 'rating_invalid', count(*) FROM ratings ANTI JOIN valid_marks USING (order_id, rating)
