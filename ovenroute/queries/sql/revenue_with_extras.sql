SELECT coalesce(sum(charge) FILTER (label = 'meat'), 0)::DECIMAL(18, 2) AS total_earned_meat,
       coalesce(sum(charge) FILTER (label = 'veg'), 0)::DECIMAL(18, 2) AS total_earned_veg,
       coalesce(sum(charge), 0)::DECIMAL(18, 2) AS total_earned
FROM (SELECT label, price + len(extra_ids) AS charge FROM sold_lines)
