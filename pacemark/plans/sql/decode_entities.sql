SELECT seq, record_key, body ->> 'entityId' AS entity_id, body ->> 'entityType' AS entity_type,
       body ->> 'gender' AS gender, try_cast(body ->> 'dateOfBirth' AS DATE) AS date_of_birth
FROM {{checked_messages}}
WHERE topic = 'entities' AND reason IS NULL
