SELECT DISTINCT *
FROM (
    SELECT * EXCLUDE (people), len(people)::INT AS people_count, unnest(people) AS person_key
    FROM policy_records
)
WHERE person_key IS NOT NULL
