WITH entity_records AS MATERIALIZED {{decode_entities}},
policy_records AS MATERIALIZED {{decoded_policy_records}},
step_records AS MATERIALIZED {{decode_steps}},
tier_records AS MATERIALIZED (SELECT *, seq AS arrival_ts FROM {{decode_rules}})
SELECT * FROM {{daily_points}}
