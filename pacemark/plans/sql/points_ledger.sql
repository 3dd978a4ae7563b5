SELECT *, (sum(delta) OVER (PARTITION BY person_key ORDER BY seq))::BIGINT AS balance
FROM (
    SELECT seq, person_key, activity_date,
           greatest(points, 0) - lag(greatest(points, 0), 1, 0)
               OVER (PARTITION BY person_key, activity_date ORDER BY seq) AS delta,
           greatest(points, 0) AS day_points
    FROM {{scored_running_steps}}
)
WHERE delta != 0
