SELECT count(*) AS pizzas_changed
FROM lines JOIN runs USING (order_id)
WHERE pickup_time IS NOT NULL AND len(exclusion_ids) > 0 AND len(extra_ids) > 0
