SELECT order_id, pizza_id, order_time, runner_id, pickup_time,
       date_sub('second', order_time, pickup_time) AS wait_seconds
FROM lines JOIN runs USING (order_id)
WHERE pickup_time BETWEEN order_time AND order_time + INTERVAL 120 MINUTE
