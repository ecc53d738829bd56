SELECT rtrim(rtrim((max(duration) - min(duration))::VARCHAR, '0'), '.') || ' Minutes'
           AS delivery_time_difference
FROM runs
