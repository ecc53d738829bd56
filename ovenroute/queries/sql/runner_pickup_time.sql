WITH by_line AS (
    SELECT runner_id, sum(wait) // (60 * count(wait)) * 0.001 AS minutes
    FROM (
        SELECT runner_id, 1000 * date_sub('second', order_time, pickup_time) AS wait
        FROM lines JOIN runs USING (order_id)
    )
    GROUP BY runner_id
),
by_order AS (
    SELECT runner_id, sum(wait) // (60 * count(wait)) * 0.001 AS minutes
    FROM (
        SELECT runner_id, 1000 * date_sub('second', order_time, pickup_time) AS wait
        FROM placed_orders JOIN runs USING (order_id)
    )
    GROUP BY runner_id
)
SELECT by_line.runner_id, round(by_line.minutes, 2) || ' Minutes' AS average_time_to_pickup,
       round(by_order.minutes, 2)::DECIMAL(18, 2) AS minutes_per_order
FROM by_line JOIN by_order ON by_line.runner_id IS NOT DISTINCT FROM by_order.runner_id
