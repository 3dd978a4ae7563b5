WITH totals AS {{daily_steps}}
SELECT person_key, activity_date, policy_id, steps, matches, rule_key, points, reason
FROM totals JOIN {{scores_of_totals}} USING (steps)
