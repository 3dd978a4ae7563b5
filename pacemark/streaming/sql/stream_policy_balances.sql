SELECT policy_id, date_trunc('month', activity_date)::DATE AS month,
       sum(greatest(points, 0))::BIGINT AS points, count(*) AS awarded_days, max(seq) AS last_seq
FROM (
    SELECT * FROM {{awards_changelog}}
    WHERE policy_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY person_key, activity_date)
)
GROUP BY ALL
