WITH spans AS (
    SELECT order_id, runner_id, pickup_time,
           pickup_time + to_milliseconds((duration * 60000)::BIGINT) AS arrival
    FROM runs
    WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration > 0
)
SELECT one.order_id, one.runner_id, count(other.order_id) AS overlapping_runs
FROM spans AS one
LEFT JOIN spans AS other
    ON one.runner_id = other.runner_id AND one.order_id <> other.order_id
       AND one.pickup_time < other.arrival AND other.pickup_time < one.arrival
GROUP BY one.order_id, one.runner_id
