WITH days AS (
    SELECT person_key, activity_date, count(*) FILTER (nth > 1) AS extra_records,
           sum(steps_count)::BIGINT AS steps, (sum(steps_count) FILTER (nth = 1))::BIGINT AS distinct_steps
    FROM (
        SELECT *, row_number() OVER (PARTITION BY person_key, recorded_at, steps_count) AS nth
        FROM {{timed_steps}}
        WHERE days_behind <= 30
    )
    GROUP BY ALL
),
totals AS (SELECT unnest([steps, distinct_steps]) AS steps FROM days),
scores AS {{scores_of_totals}}
SELECT person_key, activity_date, extra_records, d.steps, a.points, distinct_steps, b.points AS distinct_points
FROM days d JOIN scores a ON a.steps = d.steps JOIN scores b ON b.steps = distinct_steps
WHERE extra_records > 0
