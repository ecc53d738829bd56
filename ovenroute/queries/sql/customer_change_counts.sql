SELECT customer_id,
       count(*) FILTER (len(exclusion_ids) + len(extra_ids) = 0) AS no_change,
       count(*) FILTER (len(exclusion_ids) + len(extra_ids) > 0) AS pizzas_changed
FROM lines JOIN runs USING (order_id)
WHERE pickup_time IS NOT NULL
GROUP BY customer_id
