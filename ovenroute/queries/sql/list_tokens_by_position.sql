WITH lists AS (
    SELECT order_id, pizza_id, 'exclusions' AS list_name, string_split(exclusions, ',') AS pieces
    FROM lines WHERE exclusions <> ''
    UNION ALL
    SELECT order_id, pizza_id, 'extras', string_split(extras, ',') FROM lines WHERE extras <> ''
)
SELECT *, CASE WHEN regexp_full_match(token, '[0-9]{1,18}') THEN token::BIGINT END AS topping_id
FROM (
    SELECT order_id, pizza_id, list_name, generate_subscripts(pieces, 1)::INTEGER AS num,
           trim(unnest(pieces), ' ') AS token
    FROM lists
)
