SELECT * FROM {{awards_replay}}
