SELECT topic, count(seq) AS messages, count(reason) AS bad_messages, min(stop) AS first_bad_seq,
       min(reason) FILTER (seq = stop) AS first_bad_reason,
       count(seq) FILTER (coalesce(seq < stop, true)) AS readable, count(reason) = 0 AS passes
FROM (SELECT DISTINCT topic FROM {{topic_fields}})
LEFT JOIN (
    SELECT *, min(seq) FILTER (reason IS NOT NULL) OVER (PARTITION BY topic) AS stop FROM {{checked_messages}}
) USING (topic)
GROUP BY topic
