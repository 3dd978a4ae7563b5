SELECT person_key, entity_seq, policy_seq, entity_id, gender, date_of_birth,
       policy_id, effective_from, effective_to, principal
FROM {{persons_current}} JOIN {{member_policy_current}} USING (person_key)
