WITH timed AS (
    SELECT t.*, arrival_ts, lag(stream_time) OVER (ORDER BY seq) AS previous_time
    FROM {{timed_steps}} t JOIN step_records USING (seq)
)
SELECT j.seq, j.person_key, j.recorded_at, j.arrival_ts, j.previous_time,
       count(l.seq) AS dropped_records,
       count(l.seq) FILTER (l.arrival_ts::DATE - l.activity_date <= 30) AS wrongly_dropped
FROM timed j LEFT JOIN (FROM timed WHERE days_behind > 30) l ON l.stream_time = j.recorded_at
WHERE coalesce(j.recorded_at > j.previous_time, true) AND j.recorded_at > j.arrival_ts + INTERVAL 24 HOUR
GROUP BY ALL
