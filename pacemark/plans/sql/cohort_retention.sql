WITH active AS (
    SELECT person_key, date_trunc('week', activity_date)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY person_key) AS cohort_week
    FROM {{daily_steps}}
    WHERE steps > 0
),
cohorts AS (SELECT cohort_week, count(DISTINCT person_key) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT person_key) AS active_persons, active_persons / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
