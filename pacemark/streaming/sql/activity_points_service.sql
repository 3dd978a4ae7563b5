-- In one capture of all topics, seq takes the place of the arrival time.
WITH entity_records AS MATERIALIZED (SELECT *, seq AS arrival_ts FROM {{decode_entities}}),
policy_records AS MATERIALIZED (SELECT *, seq AS arrival_ts FROM {{decoded_policy_records}}),
step_records AS MATERIALIZED (SELECT * EXCLUDE (activity_date), seq AS arrival_ts FROM {{decode_steps}}),
tier_records AS MATERIALIZED (SELECT *, seq AS arrival_ts FROM {{decode_rules}})
SELECT * FROM {{stream_award_messages}}
