-- Scores each distinct value of steps in a relation named totals, which the caller defines.
SELECT steps, (count(rule_key) OVER (PARTITION BY steps))::INT AS matches, rule_key,
       coalesce(r.points, -1) AS points, '+' || coalesce(steps_from, -1) || ' steps' AS reason
FROM (SELECT DISTINCT steps FROM totals)
LEFT JOIN {{current_rules}} r ON steps_from < steps AND steps <= steps_to
QUALIFY row_number() OVER (
    PARTITION BY steps ORDER BY if(r.points >= 0, rule_key, NULL) NULLS LAST, rule_key DESC) = 1
