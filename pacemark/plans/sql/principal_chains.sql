-- Walks down from the parties at the top; whoever is never reached is on or below a circle.
WITH RECURSIVE members AS MATERIALIZED {{member_policy_current}},
moves AS (SELECT person_key, principal FROM members WHERE principal != person_key),
below (person_key, root_key, depth) AS (
    SELECT party, party, 0
    FROM (SELECT unnest([person_key, principal]) AS party FROM members EXCEPT SELECT person_key FROM moves)
    UNION ALL
    SELECT m.person_key, root_key, depth + 1 FROM below b JOIN moves m ON m.principal = b.person_key
)
SELECT person_key, principal, root_key, depth, root_key IS NULL AS circular
FROM members LEFT JOIN below USING (person_key)
