SELECT rule_key, steps_from, steps_to, points
FROM {{rule_history}}
QUALIFY seq = max(seq) OVER (PARTITION BY rule_key)
