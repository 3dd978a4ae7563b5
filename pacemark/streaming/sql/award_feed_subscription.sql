WITH feed AS (
    SELECT row_number() OVER (ORDER BY seq) - 1 AS feed_offset, person_key AS record_key, activity_date, steps, points
    FROM {{awards_changelog}}
)
SELECT *, lag(feed_offset) OVER (PARTITION BY record_key, activity_date ORDER BY feed_offset) AS replaces_offset
FROM feed
