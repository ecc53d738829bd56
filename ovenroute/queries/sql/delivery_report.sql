SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time,
       date_sub('minute', order_time, pickup_time) AS time_difference, duration,
       round(speed, 1)::DECIMAL(18, 1) AS avg_speed, pizza_count AS pizzas_ordered
FROM valid_marks JOIN placed_orders USING (order_id) JOIN run_speeds USING (order_id)
WHERE distance IS NOT NULL
