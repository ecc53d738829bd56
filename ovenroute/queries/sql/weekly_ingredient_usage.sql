SELECT time_bucket(INTERVAL 7 DAY, pickup_time::DATE, DATE '2021-01-01') AS week_start,
       topping_id, topping_name, count(*) AS portions, count(*) FILTER (is_extra) AS extra_portions
FROM line_portions JOIN lines USING (line_number) JOIN runs USING (order_id)
WHERE pickup_time IS NOT NULL
GROUP BY ALL
