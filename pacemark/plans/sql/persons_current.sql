SELECT record_key AS person_key, seq AS entity_seq, entity_id, gender, date_of_birth
FROM entity_records
WHERE record_key IS NOT NULL AND entity_type = 'person'
QUALIFY seq = max(seq) OVER (PARTITION BY record_key)
