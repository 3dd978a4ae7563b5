SELECT person_key, activity_date, policy_id, steps, points,
       sha256(person_key || '|' || activity_date) AS ticket, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM {{daily_points}}
WINDOW stratum AS (PARTITION BY date_trunc('month', activity_date), points)
QUALIFY row_number() OVER (stratum ORDER BY ticket) <= 25
