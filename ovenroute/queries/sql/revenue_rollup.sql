SELECT CASE grouping(order_month, label, pizza_id)
           WHEN 0 THEN 'pizza' WHEN 1 THEN 'label' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       order_month, label, pizza_id, count(*) AS pizzas, sum(price)::DECIMAL(18, 2) AS earned
FROM (SELECT *, date_trunc('month', order_time)::DATE AS order_month FROM sold_lines)
GROUP BY ROLLUP (order_month, label, pizza_id)
HAVING count(*) > 0
