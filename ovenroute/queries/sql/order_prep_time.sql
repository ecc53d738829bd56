SELECT order_id, pizza_count AS num_pizzas, prep_time FROM prepared_orders
