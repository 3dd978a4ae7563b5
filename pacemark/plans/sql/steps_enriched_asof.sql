SELECT seq, person_key, recorded_at::DATE AS activity_date, steps_count, entity_seq, policy_seq, policy_id
FROM step_records JOIN {{customer_history}} ON person_key = record_key
WHERE recorded_at IS NOT NULL AND steps_count IS NOT NULL
  AND valid_from <= arrival_ts AND coalesce(arrival_ts < valid_to, true)
