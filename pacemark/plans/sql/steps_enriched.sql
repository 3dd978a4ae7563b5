SELECT seq, person_key, recorded_at, recorded_at::DATE AS activity_date, steps_count,
       policy_id, gender, date_of_birth
FROM step_records JOIN {{customers_current}} ON person_key = record_key
WHERE recorded_at IS NOT NULL AND steps_count IS NOT NULL
