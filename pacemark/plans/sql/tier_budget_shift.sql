-- A total's pay can change only at a shift that puts a bound on it.
WITH days AS (SELECT steps AS total, count(*) AS n FROM {{daily_steps}} GROUP BY ALL),
totals AS (
    SELECT total, n, total AS steps FROM days
    UNION SELECT total, n, bound
    FROM days JOIN (SELECT unnest([steps_from, steps_to]) AS bound FROM {{current_rules}}) ON bound < total
),
changes AS (
    SELECT total - steps AS shift, n * (pay - lag(pay, 1, 0) OVER w) AS cost,
           n * (sign(pay) - sign(lag(pay, 1, 0) OVER w)) AS earning
    FROM (SELECT *, greatest(points, 0) AS pay FROM totals JOIN {{scores_of_totals}} USING (steps))
    WINDOW w AS (PARTITION BY total ORDER BY steps DESC)
    UNION ALL SELECT 0, 0, 0
),
costs AS (
    SELECT shift, first_value(sum(cost)) OVER w AS today,
           sum(sum(cost)) OVER w AS shifted, sum(sum(earning)) OVER w AS earners
    FROM changes
    GROUP BY shift
    WINDOW w AS (ORDER BY shift)
)
SELECT budget_percent, today::BIGINT AS current_points, shift,
       shifted::BIGINT AS shifted_points, earners::BIGINT AS earning_days
FROM (SELECT *, unnest([95, 90, 75, 50]) AS budget_percent FROM costs)
WHERE shifted * 100 <= today * budget_percent
QUALIFY shift = min(shift) OVER (PARTITION BY budget_percent)
