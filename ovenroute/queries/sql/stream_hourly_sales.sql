SELECT date_trunc('hour', order_time) AS hour_start, pizza_id, count(*) AS pizzas,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS menu_value
FROM customer_orders LEFT JOIN pizza_prices USING (pizza_id)
WHERE order_time IS NOT NULL AND pizza_id IS NOT NULL
GROUP BY hour_start, pizza_id
