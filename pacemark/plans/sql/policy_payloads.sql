SELECT seq, policy_id,
       json_object('policyId', policy_id, 'effectiveFrom', effective_from, 'effectiveTo', effective_to,
                   'principal', principal, 'people', people) AS body
FROM policy_records
