SELECT seq, entity_id,
       json_object('entityId', entity_id, 'entityType', entity_type, 'gender', gender,
                   'dateOfBirth', date_of_birth) AS body
FROM entity_records
