WITH speeds AS (
    SELECT order_id, runner_id, round(speed, 2)::DECIMAL(18, 2) AS speed
    FROM run_speeds
    WHERE runner_id IS NOT NULL AND speed IS NOT NULL
)
SELECT order_id, runner_id, speed, median_speed,
       CASE WHEN speed > median_speed THEN 'fast' ELSE 'slow' END AS direction
FROM speeds
JOIN (
    SELECT runner_id, list(speed ORDER BY speed)[(count(*) + 1) // 2] AS median_speed
    FROM speeds
    GROUP BY runner_id
) USING (runner_id)
WHERE speed > 3 * median_speed OR speed * 3 < median_speed
