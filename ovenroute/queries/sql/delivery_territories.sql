WITH links AS (
    SELECT customer_id, runner_id
    FROM placed_orders JOIN runs USING (order_id)
    WHERE customer_id IS NOT NULL AND runner_id IS NOT NULL
    GROUP BY customer_id, runner_id
    QUALIFY count(*) >= 2 AND 5 * count(*) >= sum(count(*)) OVER (PARTITION BY customer_id)
),
reachable AS (
    SELECT runner_id, runner_id AS reached FROM links
    UNION
    SELECT reachable.runner_id, onward.runner_id
    FROM reachable
    JOIN links AS outward ON outward.runner_id = reached
    JOIN links AS onward ON onward.customer_id = outward.customer_id
),
members AS (SELECT runner_id, min(reached) AS territory_id FROM reachable GROUP BY runner_id)
SELECT runner_id, territory_id, couriers, customers
FROM members
JOIN (
    SELECT territory_id, count(DISTINCT runner_id) AS couriers,
           count(DISTINCT customer_id) AS customers
    FROM members JOIN links USING (runner_id)
    GROUP BY territory_id
) USING (territory_id)
