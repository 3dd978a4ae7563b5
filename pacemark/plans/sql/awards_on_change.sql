SELECT *
FROM {{awards_capped}}
QUALIFY points IS DISTINCT FROM
    lag(points) OVER (PARTITION BY policy_id, entity_id, activity_date ORDER BY seq)
