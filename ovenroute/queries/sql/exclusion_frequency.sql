SELECT topping_id AS exclusions, topping_name AS excludedtopping, count(*) AS frequency,
       rank() OVER (ORDER BY count(*) DESC) = 1 AS most_common
FROM listed_toppings JOIN pizza_toppings USING (topping_id)
WHERE list_name = 'exclusions'
GROUP BY topping_id, topping_name
