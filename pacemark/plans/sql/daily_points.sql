SELECT person_key, activity_date, policy_id, steps, points, reason
FROM {{daily_tiers}}
WHERE points != 0
