-- The clean tables and other relations that the statements in this folder build on. All are written
-- for DuckDB in the most literal way, so that they check the Spark code instead of repeating it.
WITH RECURSIVE
lines AS (
    SELECT row_number() OVER () AS line_number, order_id, customer_id, pizza_id,
           coalesce(exclusions, '') AS exclusions, coalesce(extras, '') AS extras, order_time,
           [trim(token, ' ')::BIGINT FOR token IN string_split(coalesce(exclusions, ''), ',')
            IF regexp_full_match(trim(token, ' '), '[0-9]{1,18}')] AS exclusion_ids,
           [trim(token, ' ')::BIGINT FOR token IN string_split(coalesce(extras, ''), ',')
            IF regexp_full_match(trim(token, ' '), '[0-9]{1,18}')] AS extra_ids
    FROM customer_orders
),
recipes AS (
    SELECT pizza_id,
           [trim(token, ' ')::BIGINT FOR token IN string_split(coalesce(toppings, ''), ',')
            IF regexp_full_match(trim(token, ' '), '[0-9]{1,18}')] AS recipe_ids
    FROM pizza_recipes
),
dispatch_records AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(pickup_time, ' '), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                  AND trim(pickup_time, ' ') NOT LIKE '0000%'
             THEN try_strptime(trim(pickup_time, ' '), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        try_cast(regexp_extract(distance, '^[[:space:]]*(\d+(\.\d+)?)', 1) AS DECIMAL(10, 2))
            AS distance,
        try_cast(regexp_extract(duration, '^[[:space:]]*(\d+(\.\d+)?)', 1) AS DECIMAL(10, 2))
            AS duration,
        coalesce(cancellation, '') AS cancellation
    )
    FROM (SELECT * FROM runner_orders UNION BY NAME SELECT * FROM runner_order_changes)
),
runs AS (
    SELECT order_id, runner_id, pickup_time, distance, duration, cancellation
    FROM dispatch_records
    WHERE change_id IS NULL
),
corrected_runs AS (
    SELECT order_id, runner_id, pickup_time, distance, duration, cancellation,
           change_id AS last_change_id
    FROM dispatch_records
    QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
),
placed_orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
           count(*) AS line_count, count(pizza_id) AS pizza_count, sum(price) AS menu_value
    FROM lines LEFT JOIN pizza_prices USING (pizza_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
prepared_orders AS (
    SELECT *, date_sub('minute', order_time, pickup_time) AS prep_time
    FROM placed_orders JOIN runs USING (order_id)
    WHERE pickup_time > order_time
),
sold_lines AS (
    SELECT *
    FROM lines JOIN runs USING (order_id) JOIN pizza_prices USING (pizza_id)
    WHERE distance IS NOT NULL AND price IS NOT NULL
),
valid_marks AS (
    SELECT DISTINCT order_id, rating
    FROM ratings JOIN runs USING (order_id)
    WHERE rating BETWEEN 1 AND 5 AND cancellation = ''
),
-- DuckDB divides decimals as doubles. A quotient cut to three places is enough to round exactly.
run_speeds AS (
    SELECT *, (distance * 6000000)::HUGEINT // nullif((duration * 100)::HUGEINT, 0) * 0.001 AS speed
    FROM runs
),
worked_shifts AS (
    SELECT runner_id, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
           count(*) AS runs, coalesce(sum(distance), 0)::DECIMAL(18, 2) AS total_km
    FROM (
        SELECT *, count(*) FILTER (pickup_time > previous + INTERVAL 120 MINUTE)
                      OVER (PARTITION BY runner_id ORDER BY pickup_time) AS shift_number
        FROM (
            SELECT *,
                   lag(pickup_time) OVER (PARTITION BY runner_id ORDER BY pickup_time) AS previous
            FROM runs
            WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL
        )
    )
    GROUP BY runner_id, shift_number
),
listed_toppings AS (
    SELECT line_number, 'exclusions' AS list_name, unnest(exclusion_ids) AS topping_id,
           generate_subscripts(exclusion_ids, 1) AS place
    FROM lines
    UNION ALL
    SELECT line_number, 'extras', unnest(extra_ids), generate_subscripts(extra_ids, 1) FROM lines
),
named_changes AS (
    SELECT line_number,
           string_agg(topping_name, ', ' ORDER BY place) FILTER (list_name = 'exclusions')
               AS left_off,
           string_agg(topping_name, ', ' ORDER BY place) FILTER (list_name = 'extras') AS put_on
    FROM listed_toppings JOIN pizza_toppings USING (topping_id)
    GROUP BY line_number
),
labelled_lines AS (
    SELECT order_id, pizza_id, pizza_name, exclusions, extras,
           pizza_name || coalesce(' - Exclude ' || left_off, '')
                      || coalesce(' - Extra ' || put_on, '') AS orderitem
    FROM lines
    JOIN pizza_names USING (pizza_id)
    LEFT JOIN named_changes USING (line_number)
),
line_portions AS (
    SELECT line_number, topping_id, topping_name, false AS is_extra
    FROM lines
    JOIN recipes USING (pizza_id)
    JOIN pizza_toppings
        ON list_contains(recipe_ids, topping_id) AND NOT list_contains(exclusion_ids, topping_id)
    UNION ALL
    SELECT line_number, topping_id, topping_name, true
    FROM listed_toppings JOIN pizza_toppings USING (topping_id)
    WHERE list_name = 'extras'
),
upload_fields AS (
    SELECT record_id, coalesce(regexp_matches(record_text, layout), false) AS well_formed,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                 ELSE nullif(field, '') END
            FOR field IN [
                regexp_extract(record_text, layout, 1), regexp_extract(record_text, layout, 2),
                regexp_extract(record_text, layout, 3), regexp_extract(record_text, layout, 4),
                regexp_extract(record_text, layout, 5), regexp_extract(record_text, layout, 6)
            ]] AS fields
    FROM (
        SELECT *,
               '^' || array_to_string(repeat(['("(?:[^"]|"")*"|[^",]*)'], 6), ',') || '$' AS layout
        FROM order_uploads
    )
),
accepted_uploads AS (
    SELECT record_id, try_cast(fields[1] AS BIGINT) AS order_id,
           try_cast(fields[2] AS BIGINT) AS customer_id, try_cast(fields[3] AS BIGINT) AS pizza_id,
           fields[4] AS exclusions, fields[5] AS extras,
           try_strptime(fields[6], '%Y-%m-%d %H:%M:%S') AS order_time
    FROM upload_fields
    WHERE well_formed
      AND list_bool_and([
          coalesce(id, '') = ''
          OR regexp_full_match(id, '[+-]?\d+') AND try_cast(id AS BIGINT) IS NOT NULL
          FOR id IN fields[1:3]
      ])
      AND (coalesce(fields[6], '') = ''
           OR regexp_full_match(fields[6], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND fields[6] NOT LIKE '0000%' AND order_time IS NOT NULL)
)
