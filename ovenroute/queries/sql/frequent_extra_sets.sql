WITH held AS (
    SELECT DISTINCT line_number, topping_id
    FROM listed_toppings JOIN pizza_toppings USING (topping_id)
    WHERE list_name = 'extras'
),
subsets AS (
    SELECT line_number, [topping_id] AS ids FROM held
    UNION ALL
    SELECT line_number, list_append(ids, topping_id)
    FROM subsets JOIN held USING (line_number)
    WHERE topping_id > ids[-1] AND len(ids) < 4
)
SELECT array_to_string(ids, ',') AS topping_ids, len(ids)::INTEGER AS set_size, count(*) AS pizzas,
       count(*) / (SELECT count(DISTINCT line_number) FROM held) AS support
FROM subsets
WHERE len(ids) >= 2
GROUP BY ids
HAVING 200 * count(*) >= (SELECT count(DISTINCT line_number) FROM held)
