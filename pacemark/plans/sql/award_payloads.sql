-- Encodes a relation named awards, which the caller defines.
SELECT a.seq, person_key AS record_key,
       json_object('policy', p.body, 'customer', e.body, 'activityType', 'steps', 'date', activity_date,
                   'steps', steps, 'points', points, 'reason', reason)::TEXT AS payload
FROM awards a JOIN {{policy_payloads}} p ON p.seq = policy_seq JOIN {{entity_payloads}} e ON e.seq = entity_seq
