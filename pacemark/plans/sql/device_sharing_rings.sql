WITH RECURSIVE pairs AS MATERIALIZED {{shared_device_pairs}},
links AS (SELECT key_a AS a, key_b AS b FROM pairs UNION ALL SELECT key_b, key_a FROM pairs),
reach (person_key, other) AS (
    SELECT a, a FROM links UNION SELECT person_key, b FROM reach JOIN links ON a = other
),
members AS (SELECT person_key, min(other) AS ring_id FROM reach GROUP BY ALL)
SELECT ring_id, count(*) AS ring_size, sum(n)::BIGINT AS links,
       count(DISTINCT policy_id) AS policies, coalesce(sum(earned), 0)::BIGINT AS points
FROM members
LEFT JOIN (SELECT key_a AS person_key, count(*) AS n FROM pairs GROUP BY ALL) USING (person_key)
LEFT JOIN {{customers_current}} USING (person_key)
LEFT JOIN (SELECT person_key, sum(points) AS earned FROM {{daily_points}} WHERE points > 0 GROUP BY ALL)
    USING (person_key)
GROUP BY ALL
