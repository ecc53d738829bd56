SELECT dayname(order_time) AS order_day, count(pizza_id) AS total_volume
FROM customer_orders
GROUP BY order_day
