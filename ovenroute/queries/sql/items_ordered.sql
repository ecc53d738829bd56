SELECT count(order_id) AS pizzas_ordered FROM customer_orders
