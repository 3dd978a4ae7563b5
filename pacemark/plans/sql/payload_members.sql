SELECT seq, topic, arrival_ts, member.key AS field, member.type AS json_kind, member.value AS content
FROM {{parsed_messages}}, json_each(body) member
