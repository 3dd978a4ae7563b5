SELECT seq, person_key, activity_date, steps_count,
       (sum(steps_count) OVER (PARTITION BY person_key, activity_date ORDER BY seq))::BIGINT AS steps
FROM {{timed_steps}}
WHERE days_behind <= 30
