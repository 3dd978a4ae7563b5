SELECT *, (steps - median_steps) / spread AS score
FROM (
    SELECT *, median(abs(steps - median_steps)) OVER (PARTITION BY person_key) AS spread
    FROM (
        SELECT person_key, activity_date, steps, points,
               median(steps::DOUBLE) OVER (PARTITION BY person_key) AS median_steps
        FROM {{daily_tiers}}
        QUALIFY count(*) OVER (PARTITION BY person_key) >= 14
    )
)
WHERE spread > 0 AND steps - median_steps > 6 * spread
