WITH totals AS {{running_steps}}
SELECT seq, person_key, entity_id, policy_id, activity_date, steps, points, reason
FROM totals JOIN {{scores_of_totals}} USING (steps) JOIN {{customers_current}} USING (person_key)
