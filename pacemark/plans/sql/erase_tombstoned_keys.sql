SELECT person_key,
       (SELECT count(*) FROM entity_records WHERE person_key IN (record_key, entity_id)) AS entity_rows,
       (SELECT count(*) FROM step_records WHERE person_key IN (record_key, entity_id)) AS step_rows,
       (SELECT count(*) FROM policy_records
        WHERE list_contains(people, person_key) OR principal = person_key) AS policy_rows
FROM (
    SELECT record_key AS person_key
    FROM entity_records
    WHERE record_key IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY record_key)
        AND coalesce(entity_id, entity_type, gender, date_of_birth::TEXT) IS NULL
)
