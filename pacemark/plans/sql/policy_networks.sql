WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT person_key, coalesce('key ' || record_key, 'seq ' || seq) AS hub FROM {{member_listings}}
),
links AS MATERIALIZED (SELECT DISTINCT x.hub AS a, y.hub AS b FROM members x JOIN members y USING (person_key)),
reach (hub, person_key) AS (
    SELECT hub, min(person_key) FROM members GROUP BY hub
    UNION SELECT b, person_key FROM reach JOIN links ON a = hub
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (
    SELECT DISTINCT person_key, network_id
    FROM members JOIN (SELECT hub, min(person_key) AS network_id FROM reach GROUP BY hub) USING (hub)
)
