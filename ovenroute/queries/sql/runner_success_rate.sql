SELECT runner_id,
       round(100000 * count(*) FILTER (cancellation = '') // count(*) * 0.001, 2)
           ::DECIMAL(5, 2) AS successful_delivery_percentage
FROM runs
GROUP BY runner_id
