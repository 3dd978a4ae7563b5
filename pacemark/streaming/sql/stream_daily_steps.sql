SELECT person_key, activity_date::TIMESTAMP AS window_start,
       (activity_date + 1)::TIMESTAMP AS window_end, steps, records
FROM {{daily_steps}}
