WITH scenarios (scenario, km_rate, extra_fee, anchor, top) AS (
    VALUES ('standard', 0.30, 1.00, DATE '2021-01-01', 1),
           ('trial', 0.45, 1.50, DATE '2021-01-04', 3)
),
scenario_runs AS (
    SELECT scenario, top, order_id, distance * km_rate AS cost,
           time_bucket(INTERVAL 7 DAY, pickup_time::DATE, anchor) AS week_start,
           count(pizza_id) AS pizzas,
           coalesce(sum(price + extra_fee * len(extra_ids)), 0) AS earning
    FROM runs LEFT JOIN lines USING (order_id) LEFT JOIN pizza_prices USING (pizza_id), scenarios
    WHERE distance IS NOT NULL
    GROUP BY ALL
)
SELECT scenario, week_start, count(*) AS runs, count(*) FILTER (cost > earning) AS loss_runs,
       sum(earning)::DECIMAL(18, 2) AS earned, sum(cost)::DECIMAL(22, 4) AS runner_pay,
       (sum(earning) - sum(cost))::DECIMAL(22, 4) AS profit,
       list(order_id ORDER BY pizzas DESC, order_id)[1:top] AS largest_orders
FROM scenario_runs
GROUP BY scenario, week_start, top
