WITH fields AS {{topic_fields}},
members AS (
    SELECT seq, form, required AND json_kind != 'NULL' AS fills, content ->> '$' AS text,
           json_kind = 'NULL' OR CASE form
               WHEN 'text' THEN json_kind = 'VARCHAR'
               WHEN 'int' THEN json_kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INT) IS NOT NULL
               WHEN 'texts' THEN json_kind = 'ARRAY'
                   AND list_has_all(['VARCHAR', 'NULL'], json_type(content, '$[*]'))
               WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
               WHEN 'time' THEN try_cast(text[:10] AS DATE) IS NOT NULL AND regexp_full_match(
                   text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
           END AS fits
    FROM {{payload_members}} LEFT JOIN fields USING (topic, field)
),
verdicts AS (
    SELECT seq, bool_or(form IS NULL) AS strange, bool_and(fits) AS readable, count(*) FILTER (fills) AS filled
    FROM members
    GROUP BY seq
)
SELECT m.*,
       CASE WHEN topic NOT IN (SELECT topic FROM fields) THEN 'unknown_topic'
            WHEN trim(coalesce(payload, ''), E' \t\n\r') IN ('', 'null') THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN strange THEN 'unknown_field'
            WHEN NOT readable THEN 'bad_value'
            WHEN coalesce(filled, 0) < (SELECT count(*) FROM fields f WHERE f.topic = m.topic AND required)
                THEN 'missing_field' END AS reason
FROM {{parsed_messages}} m LEFT JOIN verdicts USING (seq)
