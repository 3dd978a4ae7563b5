WITH weeks AS {{member_weeks}}
SELECT w.person_key, w.week_start, w.steps, w.points, w.points - coalesce(b.points, 0) AS points_change,
       (sum(w.points) OVER (PARTITION BY w.person_key ORDER BY w.week_start))::BIGINT AS balance
FROM weeks w LEFT JOIN weeks b ON b.person_key = w.person_key AND b.week_start = w.week_start - 7
