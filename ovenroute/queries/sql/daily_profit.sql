WITH days AS (
    SELECT pickup_time::DATE AS pickup_date, count(distance) AS runs,
           sum(price)::DECIMAL(18, 2) AS earned, sum(fee)::DECIMAL(18, 2) AS extra_fees,
           sum(distance * 0.3)::DECIMAL(20, 3) AS runner_pay
    FROM (
        SELECT pickup_time, distance, 0 AS price, 0 AS fee FROM runs WHERE distance IS NOT NULL
        UNION ALL
        SELECT pickup_time, NULL, price, len(extra_ids) FROM sold_lines
    )
    GROUP BY pickup_date
)
SELECT *, (earned + extra_fees - runner_pay)::DECIMAL(20, 3) AS profit,
       (sum(profit) OVER (ORDER BY pickup_date NULLS LAST))::DECIMAL(20, 3) AS profit_to_date
FROM days
