SELECT time_bucket(INTERVAL 7 DAY, registration_date, DATE '2021-01-01') AS week_start,
       count(*) AS num_runners_signed_up
FROM runners
GROUP BY week_start
