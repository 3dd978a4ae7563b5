SELECT 'steps-points' AS topic, seq AS source_seq, record_key AS message_key,
       json_object('stepsFrom', steps_from, 'stepsTo', steps_to, 'points', points)::TEXT AS payload
FROM tier_records
UNION ALL SELECT 'policies', seq, policy_id, body::TEXT FROM {{policy_payloads}}
UNION ALL SELECT 'entities', seq, entity_id, body::TEXT FROM {{entity_payloads}}
