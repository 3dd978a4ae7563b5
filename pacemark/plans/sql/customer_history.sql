WITH persons AS (SELECT *, record_key AS person_key FROM entity_records WHERE entity_type = 'person'),
listings AS {{member_listings}},
instants AS (
    SELECT person_key, arrival_ts AS valid_from FROM persons
    UNION SELECT person_key, arrival_ts FROM listings
),
versions AS (
    SELECT i.*, e.seq AS entity_seq, l.seq AS policy_seq, gender, date_of_birth, policy_id
    FROM instants i
    JOIN persons e ON e.person_key = i.person_key AND e.arrival_ts <= valid_from
    JOIN listings l ON l.person_key = i.person_key AND l.arrival_ts <= valid_from
    QUALIFY row_number() OVER (
        PARTITION BY i.person_key, valid_from
        ORDER BY e.arrival_ts DESC, e.seq DESC, l.arrival_ts DESC, l.seq DESC) = 1
)
SELECT person_key, (row_number() OVER w)::INT AS version, valid_from,
       lead(valid_from) OVER w AS valid_to, entity_seq, policy_seq, gender, date_of_birth, policy_id
FROM versions
WINDOW w AS (PARTITION BY person_key ORDER BY valid_from)
