SELECT pizza_count AS num_pizzas,
       round(1000 * sum(prep_time) // count(*) * 0.001, 2)::DECIMAL(18, 2) AS avg_prep_time
FROM prepared_orders
GROUP BY pizza_count
