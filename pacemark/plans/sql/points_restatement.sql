WITH announced AS (
    SELECT a.*
    FROM {{awards_replay}} a JOIN step_records USING (seq)
    QUALIFY row_number() OVER (PARTITION BY person_key, activity_date ORDER BY arrival_ts DESC, seq DESC) = 1
)
SELECT person_key, activity_date,
       CASE WHEN a.points IS NULL THEN 'added' WHEN r.points IS NULL THEN 'withdrawn'
            WHEN a.points != r.points THEN 'rescored' ELSE 'moved' END AS kind,
       a.policy_id AS announced_policy_id, a.steps AS announced_steps, a.points AS announced_points,
       r.policy_id AS restated_policy_id, r.steps AS restated_steps, r.points AS restated_points
FROM announced a FULL JOIN {{daily_points}} r USING (person_key, activity_date)
WHERE a.points IS DISTINCT FROM r.points OR a.policy_id IS DISTINCT FROM r.policy_id
