SELECT count(*) AS orders,
       CASE WHEN count(DISTINCT pizza_count) > 1
            THEN regr_intercept(prep_time, pizza_count) END AS base_minutes,
       CASE WHEN count(DISTINCT pizza_count) > 1
            THEN regr_slope(prep_time, pizza_count) END AS minutes_per_pizza,
       CASE WHEN count(DISTINCT pizza_count) > 1 AND count(DISTINCT prep_time) > 1
            THEN corr(prep_time, pizza_count) END AS correlation
FROM prepared_orders
