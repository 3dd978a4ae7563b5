SELECT *
FROM (
    SELECT seq, (generate_subscripts(people, 1) - 1)::INT AS position, unnest(people) AS person_key,
           record_key, policy_id, effective_from, effective_to, principal
    FROM {{decoded_policy_records}}
)
WHERE person_key IS NOT NULL
