SELECT runner_id, time_bucket(INTERVAL 7 DAY, pickup_time::DATE, DATE '2021-01-01') AS week_start,
       count(*) AS runs, sum(distance)::DECIMAL(18, 2) AS total_km,
       (sum(distance) * 0.3)::DECIMAL(20, 3) AS pay
FROM corrected_runs
WHERE distance IS NOT NULL
GROUP BY ALL
