SELECT seq, topic, record_key, payload, reason FROM {{checked_messages}} WHERE reason IS NOT NULL
