SELECT pizza_name, topping_name
FROM (SELECT pizza_id, unnest(recipe_ids) AS topping_id FROM recipes)
JOIN pizza_names USING (pizza_id)
JOIN pizza_toppings USING (topping_id)
