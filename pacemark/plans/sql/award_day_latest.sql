SELECT seq,
       coalesce(policy_id, 'null') || '-' || coalesce(entity_id, 'null') || '-'
           || strftime(activity_date, '%Y%m%d') AS award_key,
       person_key, activity_date, steps, points, count(*) OVER w AS awards
FROM {{awards_changelog}}
WINDOW w AS (PARTITION BY policy_id, entity_id, activity_date)
QUALIFY seq = max(seq) OVER w
