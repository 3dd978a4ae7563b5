SELECT date_trunc('hour', arrival_ts) - to_hours(back) AS window_start, count(*) AS records,
       count(*) FILTER (record_key IS NULL OR recorded_at IS NULL OR steps_count IS NULL) AS incomplete,
       count(*) FILTER (arrival_ts > recorded_at + INTERVAL 24 HOUR) AS delayed,
       count(*) FILTER (arrival_ts < recorded_at) AS ahead,
       floor(max(epoch_us(arrival_ts) - epoch_us(recorded_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM (SELECT *, unnest(range(6)) AS back FROM step_records)
GROUP BY ALL
