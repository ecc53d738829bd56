WITH stays AS (
    SELECT order_time, pickup_time,
           unnest(range(date_trunc('hour', order_time), pickup_time, INTERVAL 1 HOUR)) AS hour_start
    FROM prepared_orders
),
-- A peak begins when an hour does, or when an order is placed.
instants AS (
    SELECT hour_start, greatest(hour_start, order_time) AS instant,
           count(*) FILTER (order_time >= hour_start) AS placed
    FROM stays
    GROUP BY ALL
)
SELECT hour_start, sum(placed)::BIGINT AS orders_placed, max(waiting) AS peak_waiting
FROM (
    SELECT hour_start, instant, placed, count(*) AS waiting
    FROM instants JOIN stays USING (hour_start)
    WHERE order_time <= instant AND instant < pickup_time
    GROUP BY ALL
)
GROUP BY hour_start
