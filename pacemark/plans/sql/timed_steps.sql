SELECT *, (stream_time::DATE - activity_date)::INT AS days_behind
FROM (SELECT *, max(recorded_at) OVER (ORDER BY seq) AS stream_time FROM {{steps_enriched}})
