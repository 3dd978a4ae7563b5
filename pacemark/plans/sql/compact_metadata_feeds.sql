SELECT 'entities' AS feed, entity_seq AS seq, person_key AS record_key FROM {{persons_current}}
UNION ALL
SELECT 'policies', seq, record_key FROM policy_records
WHERE seq IN (SELECT policy_seq FROM {{member_policy_current}})
UNION ALL
SELECT 'steps-points', max(seq), rule_key FROM {{rule_history}} GROUP BY rule_key
