SELECT person_key, seq AS policy_seq, policy_id, effective_from, effective_to, principal, people_count
FROM {{member_listings}}
QUALIFY seq = max(seq) OVER (PARTITION BY person_key)
