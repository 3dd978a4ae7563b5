SELECT person_key, activity_date, policy_id, steps, points, reason
FROM {{daily_tiers}}
QUALIFY max(activity_date) OVER () - activity_date > 30
