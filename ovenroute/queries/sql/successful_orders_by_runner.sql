SELECT runner_id, count(*) AS successful_orders
FROM runs
WHERE pickup_time IS NOT NULL
GROUP BY runner_id
