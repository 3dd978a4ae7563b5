WITH versions AS (
    SELECT seq, record_key AS policy_key, people,
           lag(people) OVER (PARTITION BY record_key ORDER BY seq) AS earlier
    FROM policy_records
    WHERE record_key IS NOT NULL AND people IS NOT NULL
),
now_listed AS (SELECT seq, policy_key, unnest(people) AS person_key FROM versions),
was_listed AS (SELECT seq, policy_key, unnest(earlier) AS person_key FROM versions)
SELECT *
FROM (
    SELECT *, 'added' AS change FROM (FROM now_listed EXCEPT FROM was_listed)
    UNION ALL SELECT *, 'removed' FROM (FROM was_listed EXCEPT FROM now_listed)
)
WHERE person_key IS NOT NULL
