SELECT seq, record_key AS rule_key, steps_from, steps_to, points, arrival_ts AS valid_from,
       lead(arrival_ts) OVER (PARTITION BY record_key ORDER BY arrival_ts, seq) AS valid_to
FROM tier_records
WHERE record_key IS NOT NULL AND steps_from IS NOT NULL AND steps_to IS NOT NULL AND points IS NOT NULL
