SELECT *, (total_earned - total_paid_to_runners)::DECIMAL(20, 3) AS remaining_amount
FROM (
    SELECT coalesce(sum(price) FILTER (label = 'meat'), 0)::DECIMAL(18, 2) AS total_earned_meat,
           coalesce(sum(price) FILTER (label = 'veg'), 0)::DECIMAL(18, 2) AS total_earned_veg,
           coalesce(sum(price), 0)::DECIMAL(18, 2) AS total_earned,
           (SELECT coalesce(sum(distance * 0.3), 0) FROM runs)::DECIMAL(20, 3)
               AS total_paid_to_runners
    FROM sold_lines
)
