WITH calendar AS (
    SELECT unnest(generate_series(min(order_time)::DATE, max(order_time)::DATE, INTERVAL 1 DAY))
               ::DATE AS order_date
    FROM customer_orders
)
SELECT order_date, (row_number() OVER (ORDER BY order_date))::INTEGER AS day_number,
       count(order_time) AS pizzas, count(DISTINCT order_id) AS orders,
       avg(count(order_time)) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS pizzas_7day_mean
FROM calendar LEFT JOIN customer_orders ON order_time::DATE = order_date
GROUP BY order_date
