SELECT d.person_key, activity_date, d.policy_id, points,
       if(activity_date < c.effective_from, 'before_start', 'after_end') AS problem,
       (SELECT arg_max(m.record_key, m.seq)
        FROM {{current_memberships}} m
        WHERE m.person_key = d.person_key
          AND coalesce(m.effective_from <= activity_date, true)
          AND coalesce(activity_date <= m.effective_to, true)) AS covering_policy_key
FROM {{daily_points}} d JOIN {{customers_current}} c USING (person_key)
WHERE points > 0 AND (activity_date < c.effective_from OR activity_date > c.effective_to)
