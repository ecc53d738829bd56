SELECT order_id, sum(copies)::BIGINT AS pizzas,
       string_agg(copies || ' x ' || orderitem, '; ' ORDER BY orderitem) AS ticket
FROM (
    SELECT order_id, orderitem, count(*) AS copies
    FROM labelled_lines
    WHERE order_id IS NOT NULL AND orderitem IS NOT NULL
    GROUP BY order_id, orderitem
)
GROUP BY order_id
