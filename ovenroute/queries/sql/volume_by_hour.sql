SELECT hour(order_time) || ':00' AS order_hour, count(pizza_id) AS total_volume
FROM customer_orders
GROUP BY order_hour
