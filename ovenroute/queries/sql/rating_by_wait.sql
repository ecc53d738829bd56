SELECT floor(prep_time + duration)::BIGINT // 10 * 10 AS wait_from, count(*) AS marks,
       avg(rating) AS mean_rating, avg((rating IN (1, 2))::INTEGER) AS low_share
FROM valid_marks JOIN prepared_orders USING (order_id)
WHERE duration IS NOT NULL
GROUP BY wait_from
