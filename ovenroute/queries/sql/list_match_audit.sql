WITH texts AS (
    SELECT extras, extra_ids, coalesce(
        try_cast(regexp_extract(extras, '^[[:space:]]*(\d+(\.\d+)?)', 1) AS DECIMAL(10, 2)), 0
    ) AS leading_number
    FROM lines
),
matches AS (
    SELECT topping_id, list_contains(extra_ids, topping_id) AS in_list,
           leading_number = topping_id AS is_prefix,
           contains(extras, topping_id::VARCHAR) AS in_text
    FROM pizza_toppings
    LEFT JOIN texts
        ON list_contains(extra_ids, topping_id) OR leading_number = topping_id
           OR contains(extras, topping_id::VARCHAR)
)
SELECT topping_id, count(*) FILTER (in_list) AS listed, count(*) FILTER (is_prefix) AS by_prefix,
       count(*) FILTER (in_text) AS by_substring,
       count(*) FILTER (in_list AND NOT is_prefix) AS prefix_missed,
       count(*) FILTER (in_text AND NOT in_list) AS substring_false
FROM matches
GROUP BY topping_id
