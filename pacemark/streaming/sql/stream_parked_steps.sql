SELECT seq, person_key, recorded_at::DATE AS activity_date, steps_count, valid_from AS released_at, policy_id
FROM step_records JOIN {{customer_history}} ON person_key = record_key
WHERE version = 1 AND recorded_at IS NOT NULL AND steps_count IS NOT NULL
  AND arrival_ts < valid_from AND valid_from <= arrival_ts + INTERVAL 720 HOUR
