SELECT count(DISTINCT order_id) AS unique_orders FROM customer_orders
