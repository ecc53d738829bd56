SELECT runner_id, count(order_id) AS runs,
       100 * count(*) FILTER (cancellation = '') / nullif(count(order_id), 0) AS success_percentage,
       coalesce(sum(distance), 0)::DECIMAL(18, 2) AS total_km,
       60 * sum(distance) FILTER (duration > 0)
          / sum(duration) FILTER (duration > 0 AND distance IS NOT NULL) AS speed_kmh,
       any_value(mean_mark) AS mean_rating
FROM runners
LEFT JOIN runs USING (runner_id)
LEFT JOIN (
    SELECT runner_id, avg(rating) AS mean_mark
    FROM valid_marks JOIN runs USING (order_id)
    GROUP BY runner_id
) USING (runner_id)
GROUP BY runner_id
