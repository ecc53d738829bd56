WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_time))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', min(order_time))) AS cohort_size
    FROM customer_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_time::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM customer_orders JOIN cohorts USING (customer_id)
WHERE order_time IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
