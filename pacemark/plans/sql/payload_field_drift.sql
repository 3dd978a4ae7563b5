SELECT topic, field,
       CASE WHEN json_kind = 'VARCHAR' THEN 'string'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_kind) END AS kind,
       count(*) AS messages, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       form IS NOT NULL AS known
FROM {{payload_members}} LEFT JOIN {{topic_fields}} USING (topic, field)
GROUP BY ALL
