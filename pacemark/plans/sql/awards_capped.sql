SELECT *
FROM {{awards_changelog}}
QUALIFY coalesce(
    seq <= min(seq) FILTER (points = 8) OVER (PARTITION BY policy_id, entity_id, activity_date), true)
