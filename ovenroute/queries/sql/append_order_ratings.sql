SELECT DISTINCT ratings.order_id, rating,
       CASE WHEN ratings.order_id IS NULL OR rating IS NULL THEN 'incomplete'
            WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
            WHEN runs.order_id IS NULL THEN 'no_run'
            WHEN cancellation <> '' THEN 'cancelled' ELSE 'stored' END AS outcome
FROM ratings LEFT JOIN runs ON ratings.order_id = runs.order_id
