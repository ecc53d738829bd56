WITH widths (column_name, declared_width) AS (
    VALUES ('exclusions', 4), ('extras', 4),
           ('pickup_time', 19), ('distance', 7), ('duration', 10), ('cancellation', 23)
),
cells AS (
    SELECT column_name, cell
    FROM customer_orders UNPIVOT (cell FOR column_name IN (exclusions, extras))
    UNION ALL
    SELECT column_name, cell
    FROM runner_orders
    UNPIVOT (cell FOR column_name IN (pickup_time, distance, duration, cancellation))
)
SELECT column_name, declared_width,
       max(length(cell))::INTEGER AS max_chars, max(strlen(cell))::INTEGER AS max_bytes,
       count(*) FILTER (length(cell) > declared_width) AS too_long,
       count(*) FILTER (strlen(cell) > length(cell)) AS non_ascii
FROM widths LEFT JOIN cells USING (column_name)
GROUP BY column_name, declared_width
