SELECT * FROM {{scored_running_steps}} WHERE points != 0
