SELECT CASE WHEN lines.order_id IS NULL THEN 'no_order_id'
            WHEN runs.order_id IS NULL THEN 'no_run'
            WHEN distance IS NOT NULL THEN 'earned'
            WHEN cancellation <> '' THEN 'cancelled' ELSE 'no_distance' END AS outcome,
       count(*) AS pizzas, count(*) - count(price) AS unpriced_pizzas,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS menu_value
FROM lines LEFT JOIN runs USING (order_id) LEFT JOIN pizza_prices USING (pizza_id)
GROUP BY outcome
