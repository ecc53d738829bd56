WITH receipt_lines AS (
    SELECT order_id, pizza_id, pizza_name, coalesce(price + len(extra_ids), 0) AS charge,
           CASE pizza_id WHEN 1 THEN 'Meat Lovers' WHEN 2 THEN 'Veg Lovers' ELSE pizza_name END
           || coalesce(' - Exclude ' || left_off, '')
           || coalesce(' - Extra ' || put_on, '') AS orderitem
    FROM lines
    JOIN runs USING (order_id)
    LEFT JOIN pizza_names USING (pizza_id)
    LEFT JOIN pizza_prices USING (pizza_id)
    LEFT JOIN named_changes USING (line_number)
    WHERE distance IS NOT NULL
)
SELECT order_id, pizza_id, pizza_name, orderitem, count(*) AS pizzas,
       sum(charge)::DECIMAL(18, 2) AS amount,
       (sum(sum(charge)) OVER (PARTITION BY order_id))::DECIMAL(18, 2) AS order_total
FROM receipt_lines
GROUP BY order_id, pizza_id, pizza_name, orderitem
