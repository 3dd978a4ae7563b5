SELECT seq, record_key, try_cast(body ->> 'stepsFrom' AS INT) AS steps_from,
       try_cast(body ->> 'stepsTo' AS INT) AS steps_to, try_cast(body ->> 'points' AS INT) AS points,
       record_key IS NOT NULL AND seq = max(seq) OVER (PARTITION BY record_key) AS is_current
FROM {{checked_messages}}
WHERE topic = 'steps-points' AND reason IS NULL
