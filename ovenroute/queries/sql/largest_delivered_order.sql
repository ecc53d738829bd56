SELECT order_id, count(pizza_id) AS pizzas_count
FROM lines JOIN runs USING (order_id)
WHERE pickup_time IS NOT NULL
GROUP BY order_id
ORDER BY pizzas_count DESC, order_id
LIMIT 1
