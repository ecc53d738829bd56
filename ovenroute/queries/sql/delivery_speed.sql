SELECT runner_id, order_id, round(speed, 2) || ' km/h' AS average_speed
FROM run_speeds
WHERE duration IS NOT NULL
