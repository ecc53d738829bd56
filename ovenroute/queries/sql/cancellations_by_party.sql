SELECT reason,
       CASE WHEN reason LIKE '%restaurant%' THEN 'restaurant'
            WHEN reason LIKE '%customer%' THEN 'customer' ELSE 'other' END AS party,
       count(*) AS runs, count(pickup_time) AS after_pickup,
       count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT pickup_time,
           array_to_string([CASE WHEN letter BETWEEN 'A' AND 'Z' THEN lower(letter) ELSE letter END
                            FOR letter IN string_split(trim(cancellation, ' '), '')], '') AS reason
    FROM runs
    WHERE cancellation <> ''
)
GROUP BY reason
