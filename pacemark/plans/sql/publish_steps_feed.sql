SELECT seq AS source_seq, entity_id AS message_key,
       json_object('entityId', entity_id,
                   'dateOfRecording', rtrim(rtrim(strftime(recorded_at, '%Y-%m-%dT%H:%M:%S.%f'), '0'), '.'),
                   'stepsCount', steps_count)::TEXT AS payload
FROM step_records
