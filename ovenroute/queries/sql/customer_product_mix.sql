SELECT customer_id, pizza_name, count(*) AS total_pizzas_ordered
FROM lines JOIN pizza_names USING (pizza_id)
GROUP BY customer_id, pizza_name
