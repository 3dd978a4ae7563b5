WITH counted AS (
    SELECT k.*, arrival_ts
    FROM {{steps_enriched_asof}} k JOIN step_records USING (seq)
    QUALIFY max(activity_date) OVER (ORDER BY arrival_ts, seq) - activity_date <= 30
),
running AS (
    SELECT seq, arrival_ts, person_key, activity_date, (sum(steps_count) OVER w)::BIGINT AS steps,
           first_value(entity_seq) OVER w AS entity_seq, first_value(policy_seq) OVER w AS policy_seq
    FROM counted
    WINDOW w AS (PARTITION BY person_key, activity_date ORDER BY arrival_ts, seq)
),
winners AS (
    SELECT t.seq, points, steps_from
    FROM running t JOIN {{rule_history}} ON steps_from < steps AND steps <= steps_to
    WHERE valid_from <= arrival_ts AND coalesce(arrival_ts < valid_to, true)
    QUALIFY row_number() OVER (
        PARTITION BY t.seq ORDER BY if(points >= 0, rule_key, NULL) NULLS LAST, rule_key DESC) = 1
)
SELECT t.seq, person_key, entity_seq, policy_seq, entity_id, policy_id, activity_date, steps,
       coalesce(w.points, -1) AS points, '+' || coalesce(steps_from, -1) || ' steps' AS reason
FROM running t
JOIN entity_records e ON e.seq = entity_seq
JOIN policy_records p ON p.seq = policy_seq
LEFT JOIN winners w ON w.seq = t.seq
WHERE w.points IS DISTINCT FROM 0
