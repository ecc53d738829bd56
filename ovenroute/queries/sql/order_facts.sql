SELECT order_id, customer_id, order_time, coalesce(line_count, 0) AS pizzas,
       runner_id, pickup_time, distance, duration,
       CASE WHEN runs.order_id IS NULL THEN 'unassigned'
            WHEN cancellation <> '' THEN 'cancelled'
            WHEN pickup_time IS NOT NULL THEN 'picked_up' ELSE 'open' END AS status,
       coalesce(CASE WHEN distance IS NOT NULL THEN menu_value END, 0)::DECIMAL(18, 2) AS earned,
       coalesce(distance * 0.3, 0)::DECIMAL(20, 3) AS runner_pay
FROM placed_orders FULL JOIN runs USING (order_id)
