SELECT record_key, last_seen, last_seen + INTERVAL 168 HOUR AS alert_at,
       (sum(n) OVER w)::BIGINT AS records_before
FROM (SELECT record_key, arrival_ts AS last_seen, count(*) AS n FROM step_records GROUP BY ALL)
WHERE record_key IS NOT NULL
WINDOW w AS (PARTITION BY record_key ORDER BY last_seen)
QUALIFY coalesce(lead(last_seen) OVER w, (SELECT max(arrival_ts) FROM step_records)) > alert_at
