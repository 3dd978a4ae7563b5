SELECT policy_id, person_key, date_trunc('week', activity_date)::DATE AS week_start,
       sum(steps)::BIGINT AS steps, sum(greatest(points, 0))::BIGINT AS points
FROM {{daily_tiers}}
GROUP BY ALL
