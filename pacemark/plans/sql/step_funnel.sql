SELECT arrival_date, outcome, count(*) AS records, coalesce(sum(steps_count), 0)::BIGINT AS steps,
       count(DISTINCT record_key) AS distinct_keys
FROM (
    SELECT *, arrival_ts::DATE AS arrival_date,
           CASE WHEN record_key IS NULL THEN 'no_key'
                WHEN recorded_at IS NULL OR steps_count IS NULL THEN 'incomplete'
                WHEN record_key NOT IN (SELECT person_key FROM {{customers_current}}) THEN 'not_customer'
                WHEN seq IN (SELECT seq FROM {{late_steps}}) THEN 'late'
                WHEN seq IN (SELECT seq FROM {{awards_changelog}}) THEN 'awarded'
                ELSE 'zero_points' END AS outcome
    FROM step_records
)
GROUP BY ALL
