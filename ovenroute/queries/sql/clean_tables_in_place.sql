WITH cleaned_columns AS (
    SELECT 'customer_orders' AS table_name, unnest(['exclusions', 'extras']) AS column_name
    UNION ALL
    SELECT 'runner_orders', unnest(['pickup_time', 'distance', 'duration', 'cancellation'])
),
cells AS (
    SELECT cleaned, unnest(['exclusions', 'extras']) AS column_name,
           unnest([exclusions, extras]) AS cell
    FROM (
        SELECT false AS cleaned, exclusions, extras FROM customer_orders
        UNION ALL
        SELECT true, exclusions, extras FROM lines
    )
    UNION ALL
    SELECT cleaned, unnest(['pickup_time', 'distance', 'duration', 'cancellation']),
           unnest([pickup_time, distance, duration, cancellation])
    FROM (
        SELECT false AS cleaned, COLUMNS(*)::VARCHAR FROM runner_orders
        UNION ALL
        SELECT true, COLUMNS(*)::VARCHAR FROM runs
    )
)
SELECT table_name, column_name,
       count(*) FILTER (NOT cleaned) AS rows_before,
       count(*) FILTER (NOT cleaned AND cell IS NULL) AS nulls_before,
       count(*) FILTER (cleaned) AS rows_after,
       count(*) FILTER (cleaned AND cell IS NULL) AS nulls_after
FROM cleaned_columns LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
