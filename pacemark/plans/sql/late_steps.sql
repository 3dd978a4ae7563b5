SELECT seq, person_key, activity_date, steps_count, stream_time, days_behind
FROM {{timed_steps}}
WHERE days_behind > 30
