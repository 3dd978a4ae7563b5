SELECT policy_id, week_start, person_key,
       (rank() OVER (PARTITION BY policy_id, week_start ORDER BY points DESC, steps DESC))::INT AS place,
       points, steps, count(*) OVER (PARTITION BY policy_id, week_start) AS competitors
FROM {{member_weeks}}
WHERE policy_id IS NOT NULL AND points > 0
QUALIFY place <= 3
