WITH days AS {{daily_steps}}
SELECT d.person_key, d.activity_date, d.steps,
       (sum(e.steps) FILTER (d.activity_date - e.activity_date < 7))::BIGINT AS steps_7d,
       (sum(e.steps) FILTER (d.activity_date - e.activity_date < 28))::BIGINT AS steps_28d,
       (count(*) FILTER (d.activity_date - e.activity_date < 28))::INT AS days_28d,
       steps_28d / days_28d AS mean_28d, count(*) FILTER (e.steps >= d.steps) = 1 AS is_best
FROM days d JOIN days e ON e.person_key = d.person_key AND e.activity_date <= d.activity_date
GROUP BY d.person_key, d.activity_date, d.steps
