SELECT order_id, pizza_id,
       coalesce(string_agg(
           CASE WHEN helpings > 1 THEN helpings || 'x' ELSE '' END || topping_name, ', '
           ORDER BY topping_name, topping_id
       ), '') AS ingredients,
       coalesce(sum(helpings), 0)::BIGINT AS portions
FROM lines
LEFT JOIN (
    SELECT line_number, topping_id, topping_name, count(*) AS helpings
    FROM line_portions
    WHERE topping_name IS NOT NULL
    GROUP BY ALL
) USING (line_number)
GROUP BY line_number, order_id, pizza_id
