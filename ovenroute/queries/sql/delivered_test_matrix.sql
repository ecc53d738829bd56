SELECT pickup_time IS NOT NULL AS picked, cancellation = '' AS uncancelled,
       distance IS NOT NULL AS driven, duration IS NOT NULL AS timed,
       count(DISTINCT order_id) AS runs, count(line_number) AS pizzas
FROM runs LEFT JOIN lines USING (order_id)
GROUP BY ALL
