SELECT count(pickup_time) AS successful_orders FROM runs
