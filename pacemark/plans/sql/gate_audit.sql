WITH scored AS {{scored_running_steps}},
staged AS (
    SELECT *, 'scored' AS stage FROM scored
    UNION ALL SELECT *, 'nonzero' FROM {{awards_changelog}}
    UNION ALL SELECT *, 'capped' FROM {{awards_capped}}
    UNION ALL SELECT *, 'on_change' FROM {{awards_on_change}}
)
SELECT activity_date, stage, count(seq) AS awards, coalesce(sum(points), 0)::BIGINT AS points_sum,
       count(seq) FILTER (points < 0) AS negative_awards, count(DISTINCT person_key) AS persons
FROM (SELECT DISTINCT activity_date, unnest(['scored', 'nonzero', 'capped', 'on_change']) AS stage FROM scored)
LEFT JOIN staged USING (activity_date, stage)
GROUP BY ALL
