WITH couriers AS (
    SELECT runner_id, registration_date, min(pickup_time)::DATE AS first_day
    FROM runners LEFT JOIN runs USING (runner_id)
    WHERE registration_date IS NOT NULL
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 7 DAY, registration_date, DATE '2021-01-01') AS week_start,
       count(*) AS signed_up, count(*) FILTER (first_day IS NULL) AS never_active,
       count(*) FILTER (first_day < registration_date) AS active_before,
       count(*) FILTER (first_day >= registration_date) AS activated,
       avg(first_day - registration_date) FILTER (first_day >= registration_date)
           AS mean_days_to_first
FROM couriers
GROUP BY week_start
