WITH picked_up AS (
    SELECT customer_id, distance,
           CASE WHEN row_number() OVER (PARTITION BY customer_id, order_id) = 1
                THEN distance END AS once_per_order
    FROM lines JOIN runs USING (order_id)
    WHERE pickup_time IS NOT NULL
)
SELECT customer_id,
       round((1000 * sum(distance))::HUGEINT // count(distance) * 0.001, 2)
           ::DECIMAL(10, 2) AS average_distance,
       round((1000 * sum(once_per_order))::HUGEINT // count(once_per_order) * 0.001, 2)
           ::DECIMAL(10, 2) AS distance_per_order
FROM picked_up
GROUP BY customer_id
