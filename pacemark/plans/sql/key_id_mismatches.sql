SELECT *, CASE WHEN record_key IS NULL THEN 'null_key' WHEN payload_id IS NULL THEN 'null_id'
               ELSE 'different' END AS kind
FROM (
    SELECT 'entities' AS feed, seq, record_key, entity_id AS payload_id FROM entity_records
    UNION ALL SELECT 'policies', seq, record_key, policy_id FROM policy_records
    UNION ALL SELECT 'steps', seq, record_key, entity_id FROM step_records
)
WHERE NOT coalesce(record_key = payload_id, false)
