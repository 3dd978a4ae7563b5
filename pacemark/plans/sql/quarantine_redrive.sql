WITH trimmed AS (
    SELECT seq, json_group_object(field, content)::TEXT AS known_members
    FROM {{payload_members}} SEMI JOIN {{topic_fields}} USING (topic, field)
    GROUP BY seq
),
repaired AS MATERIALIZED (
    SELECT seq, topic, record_key, arrival_ts,
           if(reason = 'unknown_field', coalesce(known_members, '{}'), payload) AS payload
    FROM {{checked_messages}} LEFT JOIN trimmed USING (seq)
),
stored AS MATERIALIZED {{daily_points_from_messages}},
corrected AS MATERIALIZED (WITH topic_messages AS (FROM repaired) SELECT * FROM {{daily_points_from_messages}})
SELECT person_key, activity_date,
       CASE WHEN s.steps IS NULL THEN 'added' WHEN c.steps IS NULL THEN 'removed' ELSE 'updated' END AS change,
       s.policy_id AS old_policy_id, s.steps AS old_steps, s.points AS old_points,
       c.policy_id AS new_policy_id, c.steps AS new_steps, c.points AS new_points
FROM stored s FULL JOIN corrected c USING (person_key, activity_date)
WHERE (s.policy_id, s.steps, s.points, s.reason) IS DISTINCT FROM (c.policy_id, c.steps, c.points, c.reason)
