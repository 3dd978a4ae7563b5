SELECT * FROM {{running_steps}}
