-- A message's round takes the place of its arrival time, so metadata precedes the steps of its own round.
WITH rounds AS MATERIALIZED (
    SELECT DISTINCT seq, 1 + (arrival_ts >= '2024-02-01')::INT + (arrival_ts >= '2024-03-01')::INT AS arrival_ts
    FROM topic_messages
),
entity_records AS MATERIALIZED (SELECT * FROM {{decode_entities}} JOIN rounds USING (seq)),
policy_records AS MATERIALIZED (SELECT * FROM {{decoded_policy_records}} JOIN rounds USING (seq)),
step_records AS MATERIALIZED (SELECT * EXCLUDE (activity_date) FROM {{decode_steps}} JOIN rounds USING (seq)),
tier_records AS MATERIALIZED (SELECT * FROM {{decode_rules}} JOIN rounds USING (seq))
SELECT seq, record_key, payload, arrival_ts AS round_no FROM {{stream_award_messages}} JOIN rounds USING (seq)
