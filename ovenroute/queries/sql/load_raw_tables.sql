WITH whole_columns AS (
    SELECT 'customer_orders' AS table_name, *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM customer_orders)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'runner_orders', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM runner_orders)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'runners', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM runners)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pizza_names', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM pizza_names)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pizza_recipes', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM pizza_recipes)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pizza_toppings', *
    FROM (SELECT list(COLUMNS(*)::VARCHAR) FROM pizza_toppings)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, len(cells) AS row_count,
       len([cell FOR cell IN cells IF cell IS NULL]) AS null_count,
       len([cell FOR cell IN cells IF cell = '']) AS empty_count,
       len(list_distinct(cells)) AS distinct_count
FROM (SELECT * REPLACE (coalesce(cells, []) AS cells) FROM whole_columns)
