SELECT period_start, topping_id, count(*) FILTER (list_name = 'extras') AS added,
       count(*) FILTER (list_name = 'exclusions') AS excluded
FROM (
    SELECT order_time::DATE - unnest(range(7))::INTEGER AS period_start, topping_id, list_name
    FROM lines JOIN listed_toppings USING (line_number) JOIN pizza_toppings USING (topping_id)
    WHERE order_time IS NOT NULL
)
GROUP BY period_start, topping_id
