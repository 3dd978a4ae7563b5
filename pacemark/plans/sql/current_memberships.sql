SELECT *
FROM {{member_listings}}
WHERE seq IN (
    SELECT max(seq) FROM policy_records
    WHERE record_key IS NOT NULL AND people IS NOT NULL
    GROUP BY record_key
)
