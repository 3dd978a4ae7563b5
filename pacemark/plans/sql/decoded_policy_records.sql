SELECT seq, record_key, body ->> 'policyId' AS policy_id,
       try_cast(body ->> 'effectiveFrom' AS DATE) AS effective_from,
       try_cast(body ->> 'effectiveTo' AS DATE) AS effective_to,
       body ->> 'principal' AS principal, json_extract_string(body, '$.people[*]') AS people
FROM {{checked_messages}}
WHERE topic = 'policies' AND reason IS NULL
