WITH drafts AS (SELECT DISTINCT draft_name FROM tier_drafts),
drafted AS (
    SELECT *
    FROM tier_drafts
    WHERE record_key IS NOT NULL AND steps_from IS NOT NULL AND steps_to IS NOT NULL AND points IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY draft_name, record_key)
),
days AS (
    SELECT d.draft_name, person_key, activity_date, greatest(d.points, 0) AS paid,
           coalesce(arg_min(r.points, r.record_key), 0) AS offered
    FROM (SELECT *, unnest((SELECT list(draft_name) FROM drafts)) AS draft_name FROM {{daily_tiers}}) d
    LEFT JOIN drafted r
      ON r.draft_name = d.draft_name AND steps_from < steps AND steps <= steps_to AND r.points >= 0
    GROUP BY ALL
),
persons AS (
    SELECT draft_name, person_key, sum(paid) AS earned, sum(offered) AS would_earn,
           count(*) FILTER (paid != offered) AS changed
    FROM days
    GROUP BY ALL
)
SELECT draft_name, coalesce(sum(earned), 0)::BIGINT AS current_points,
       coalesce(sum(would_earn), 0)::BIGINT AS draft_points, coalesce(sum(changed), 0)::BIGINT AS changed_days,
       count(*) FILTER (would_earn > earned) AS gainers, count(*) FILTER (would_earn < earned) AS losers
FROM drafts LEFT JOIN persons USING (draft_name)
GROUP BY ALL
