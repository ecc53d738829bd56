SELECT pizza_id, count(*) AS pizzas_delivered
FROM lines JOIN runs USING (order_id)
WHERE cancellation = ''
GROUP BY pizza_id
