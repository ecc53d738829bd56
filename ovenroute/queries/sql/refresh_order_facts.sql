WITH all_orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
           count(*) AS line_count, sum(price) AS menu_value
    FROM (SELECT * FROM customer_orders UNION ALL BY NAME SELECT * FROM accepted_uploads)
    LEFT JOIN pizza_prices USING (pizza_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, customer_id, order_time, coalesce(line_count, 0) AS pizzas,
       runner_id, pickup_time, distance, duration,
       CASE WHEN corrected_runs.order_id IS NULL THEN 'unassigned'
            WHEN cancellation <> '' THEN 'cancelled'
            WHEN pickup_time IS NOT NULL THEN 'picked_up' ELSE 'open' END AS status,
       coalesce(CASE WHEN distance IS NOT NULL THEN menu_value END, 0)::DECIMAL(18, 2) AS earned,
       coalesce(distance * 0.3, 0)::DECIMAL(20, 3) AS runner_pay
FROM all_orders FULL JOIN corrected_runs USING (order_id)
