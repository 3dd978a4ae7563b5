WITH covers AS {{current_memberships}}
SELECT a.person_key, a.record_key AS policy_a, b.record_key AS policy_b,
       greatest(a.effective_from, b.effective_from) AS overlap_from,
       least(a.effective_to, b.effective_to) AS overlap_to
FROM covers a JOIN covers b ON a.person_key = b.person_key AND a.record_key < b.record_key
WHERE coalesce(overlap_from <= overlap_to, true)
