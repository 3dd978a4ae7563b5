SELECT if(reason IS NULL, topic, 'quarantine') AS destination, arrival_ts::DATE AS arrival_date,
       count(*) AS messages, count(*) FILTER (record_key IS NULL) AS null_keys,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM {{checked_messages}}
GROUP BY ALL
