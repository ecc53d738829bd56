SELECT runner_id, count(*) AS runs, count(*) FILTER (cancellation = '') AS uncancelled_runs,
       round(100000 * uncancelled_runs // count(*) * 0.001, 2)
           ::DECIMAL(5, 2) AS successful_delivery_percentage
FROM corrected_runs
GROUP BY runner_id
