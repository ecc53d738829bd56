WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY pizza_id) AS holders,
           count(DISTINCT order_id) OVER () AS all_orders
    FROM (SELECT DISTINCT order_id, pizza_id FROM customer_orders)
    WHERE order_id IS NOT NULL AND pizza_id IS NOT NULL
)
SELECT a.pizza_id AS pizza_a, b.pizza_id AS pizza_b, count(*) AS orders_both,
       a.holders AS orders_a, b.holders AS orders_b,
       count(*) * a.all_orders / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.pizza_id < b.pizza_id
GROUP BY a.pizza_id, b.pizza_id, a.holders, b.holders, a.all_orders
