SELECT person_key,
       CASE WHEN policy_seq IS NULL THEN 'no_policy'
            WHEN EXISTS (FROM entity_records WHERE record_key = person_key) THEN 'not_a_person'
            ELSE 'unknown_member' END AS problem,
       (SELECT count(*) FROM step_records WHERE record_key = person_key) AS step_rows
FROM (FROM {{persons_current}} FULL JOIN {{member_policy_current}} USING (person_key))
WHERE entity_seq IS NULL OR policy_seq IS NULL
