WITH days AS {{daily_tiers}},
totals AS (
    SELECT walked, steps_short, walked + steps_short AS steps
    FROM (SELECT walked, unnest(range(1, 501)) AS steps_short FROM (SELECT DISTINCT steps AS walked FROM days))
),
tries AS (SELECT walked, steps_short, points AS points_in_reach FROM totals JOIN {{scores_of_totals}} USING (steps))
SELECT person_key, activity_date, steps, points, min(steps_short) AS steps_short,
       arg_min(points_in_reach, steps_short) AS points_in_reach
FROM days JOIN tries ON walked = steps AND points_in_reach > greatest(points, 0)
GROUP BY ALL
