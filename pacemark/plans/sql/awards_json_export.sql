WITH awards AS (
    SELECT a.*, entity_seq, policy_seq FROM {{awards_changelog}} a JOIN {{customers_current}} USING (person_key)
)
SELECT * FROM {{award_payloads}}
