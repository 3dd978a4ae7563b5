SELECT policy_id, month,
       (SELECT count(*) FROM {{customers_current}} c WHERE c.policy_id = d.policy_id) AS customers,
       count(DISTINCT person_key) AS active_members, count(*) FILTER (points > 0) AS earning_days,
       sum(steps)::BIGINT AS steps, sum(greatest(points, 0))::BIGINT AS points,
       first(person_key ORDER BY earned DESC, person_key) FILTER (earned > 0) AS top_member
FROM (
    SELECT *, date_trunc('month', activity_date)::DATE AS month,
           sum(greatest(points, 0)) OVER (PARTITION BY person_key, month) AS earned
    FROM {{daily_tiers}}
    WHERE policy_id IS NOT NULL
) d
GROUP BY policy_id, month
