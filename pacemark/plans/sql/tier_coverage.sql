WITH bounds AS (SELECT unnest([steps_from, steps_to]) AS range_to FROM {{current_rules}} UNION SELECT NULL),
days AS {{daily_steps}},
totals AS (
    SELECT (row_number() OVER w)::INT AS range_no, lag(range_to) OVER w AS range_from, range_to,
           coalesce(range_to, 9223372036854775807) AS steps
    FROM bounds
    WINDOW w AS (ORDER BY range_to NULLS LAST)
)
SELECT range_no, range_from, range_to, matches, rule_key, points,
       count(person_key) AS person_days, count(DISTINCT person_key) AS persons
FROM totals t
JOIN {{scores_of_totals}} USING (steps)
LEFT JOIN days d ON coalesce(range_from < d.steps, true) AND d.steps <= t.steps
GROUP BY ALL
