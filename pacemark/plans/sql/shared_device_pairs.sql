WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY record_key) AS own
    FROM (
        SELECT DISTINCT record_key, recorded_at, steps_count
        FROM step_records
        WHERE record_key IS NOT NULL AND recorded_at IS NOT NULL AND steps_count > 0
    )
)
SELECT a.record_key AS key_a, b.record_key AS key_b, count(*) AS shared_readings,
       count(DISTINCT recorded_at::DATE) AS shared_days, count(*) / (a.own + b.own - count(*)) AS similarity
FROM readings a JOIN readings b USING (recorded_at, steps_count)
WHERE a.record_key < b.record_key
GROUP BY key_a, key_b, a.own, b.own
HAVING count(*) >= 5
