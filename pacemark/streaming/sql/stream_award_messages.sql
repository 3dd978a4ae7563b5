WITH awards AS {{awards_replay}}
SELECT * FROM {{award_payloads}}
