WITH graces AS (SELECT unnest([0, 1, 3, 7, 14, 30, 60]) AS grace_days),
totals AS (
    SELECT grace_days, person_key, activity_date, count(*) FILTER (days_behind > grace_days) AS dropped,
           sum(steps_count) FILTER (days_behind <= grace_days) AS steps
    FROM (SELECT *, unnest((SELECT list(grace_days) FROM graces)) AS grace_days FROM {{timed_steps}})
    GROUP BY ALL
)
SELECT grace_days, coalesce(sum(dropped), 0)::BIGINT AS dropped_records,
       count(DISTINCT person_key) FILTER (dropped > 0) AS affected_persons,
       count(steps) AS person_days, sum(greatest(points, 0))::BIGINT AS points
FROM graces LEFT JOIN totals USING (grace_days) LEFT JOIN {{scores_of_totals}} USING (steps)
GROUP BY ALL
