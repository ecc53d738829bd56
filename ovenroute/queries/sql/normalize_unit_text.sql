WITH trimmed AS (
    SELECT DISTINCT order_id, nullif(trim(distance, ' '), '') AS distance,
           regexp_replace(duration, '[mM][iI][nN]([uU][tT][eE])?[sS]?', '', 'g') AS duration
    FROM runner_orders
)
SELECT order_id,
       CASE WHEN right(distance, 2) IN ('km', 'kM', 'Km', 'KM') THEN distance
            ELSE distance || ' km' END AS distance_text,
       nullif(trim(duration, ' '), '') AS duration_bare,
       duration_bare || ' minutes' AS duration_text
FROM trimmed
