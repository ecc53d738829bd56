WITH changes AS (
    SELECT pizza_id, list_name, topping_id, count(DISTINCT line_number) AS pizzas
    FROM lines JOIN listed_toppings USING (line_number) JOIN pizza_toppings USING (topping_id)
    GROUP BY ALL
)
SELECT pizza_id, list_name,
       (row_number() OVER (PARTITION BY pizza_id, list_name ORDER BY pizzas DESC, topping_id))
           ::INTEGER AS place,
       topping_id, pizzas, pizzas / all_lines AS share,
       coalesce(list_contains(recipe_ids, topping_id), false) AS in_recipe
FROM changes
JOIN (SELECT pizza_id, count(*) AS all_lines FROM lines GROUP BY pizza_id) USING (pizza_id)
LEFT JOIN recipes USING (pizza_id)
QUALIFY place <= 3
