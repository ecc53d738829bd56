SELECT runner_id, count(*) AS runs, avg(distance * 60 / duration) AS mean_kmh,
       CASE WHEN count(DISTINCT pickup_time::DATE) > 1
            THEN 30 * regr_slope(distance * 60 / duration, pickup_time::DATE - DATE '2021-01-01')
       END AS kmh_per_30_days
FROM runs
WHERE runner_id IS NOT NULL AND cancellation = '' AND pickup_time IS NOT NULL
  AND distance > 0 AND distance * 60 <= 120 * duration
GROUP BY runner_id
