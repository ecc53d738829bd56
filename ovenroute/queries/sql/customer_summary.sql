WITH histories AS (
    SELECT *, lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) AS previous_time
    FROM placed_orders LEFT JOIN runs USING (order_id)
    WHERE customer_id IS NOT NULL
),
favourites AS (
    SELECT placed_orders.customer_id, pizza_id
    FROM placed_orders JOIN lines USING (order_id)
    WHERE pizza_id IS NOT NULL
    GROUP BY placed_orders.customer_id, pizza_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY placed_orders.customer_id ORDER BY count(*) DESC, pizza_id
    )
)
SELECT customer_id, count(*) AS orders, sum(line_count)::BIGINT AS pizzas,
       coalesce(sum(menu_value) FILTER (distance IS NOT NULL), 0)::DECIMAL(18, 2) AS spent,
       min(order_time) AS first_order, max(order_time) AS last_order,
       max(date_sub('second', previous_time, order_time)) AS longest_gap_seconds,
       any_value(pizza_id) AS favourite_pizza_id
FROM histories LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id
