SELECT runner_id, count(*) AS shifts, avg(runs) AS runs_per_shift,
       sum(date_sub('second', first_pickup, last_pickup)) / 3600 AS shift_hours,
       max(date_sub('second', first_pickup, last_pickup)) / 3600 AS longest_shift_hours
FROM worked_shifts
GROUP BY runner_id
