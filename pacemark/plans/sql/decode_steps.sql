SELECT seq, record_key, body ->> 'entityId' AS entity_id,
       try_cast((body ->> 'dateOfRecording')[:26] AS TIMESTAMP) AS recorded_at,
       epoch_ms(date_trunc('millisecond', recorded_at)) AS event_ms, recorded_at::DATE AS activity_date,
       try_cast(body ->> 'stepsCount' AS INT) AS steps_count
FROM {{checked_messages}}
WHERE topic = 'steps' AND reason IS NULL
