SELECT *
FROM (
    SELECT person_key, c.policy_id,
           EXISTS (FROM entity_records e WHERE e.record_key = person_key AND e.seq > entity_seq) AS retyped,
           EXISTS (FROM policy_records n WHERE n.record_key = p.record_key AND n.seq > p.seq) AS delisted
    FROM {{customers_current}} c JOIN policy_records p ON p.seq = policy_seq
)
WHERE retyped OR delisted
