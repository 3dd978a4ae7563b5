SELECT person_key, activity_date, policy_id, sum(steps_count)::BIGINT AS steps,
       count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM {{timed_steps}}
WHERE days_behind <= 30
GROUP BY ALL
