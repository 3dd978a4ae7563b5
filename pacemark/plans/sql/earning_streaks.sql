WITH days AS (
    SELECT *, activity_date - 1 IS DISTINCT FROM
              lag(activity_date) OVER (PARTITION BY person_key ORDER BY activity_date) AS begins
    FROM {{daily_points}}
    WHERE points > 0
),
runs AS (
    SELECT person_key, start_date, max(activity_date) AS end_date,
           count(*)::INT AS days, sum(points)::BIGINT AS points
    FROM (
        SELECT *, max(activity_date) FILTER (begins)
                  OVER (PARTITION BY person_key ORDER BY activity_date) AS start_date
        FROM days
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY person_key ORDER BY days DESC, start_date) = 1 AS is_longest
FROM runs
