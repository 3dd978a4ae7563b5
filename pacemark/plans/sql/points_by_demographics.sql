SELECT grouping(gender, age_band, month)::INT AS level, gender, age_band, month,
       count(DISTINCT person_key) AS persons, count(*) AS person_days,
       count(*) FILTER (points > 0) AS earning_days, sum(greatest(points, 0))::BIGINT AS points
FROM (
    SELECT person_key, gender, points, date_trunc('month', activity_date)::DATE AS month,
           year(activity_date) - year(date_of_birth)
               - (strftime(activity_date, '%m%d') < strftime(date_of_birth, '%m%d'))::INT AS completed,
           if(date_of_birth <= activity_date, completed // 10 * 10, NULL)::INT AS age_band
    FROM {{daily_tiers}} JOIN {{customers_current}} USING (person_key)
)
GROUP BY CUBE (gender, age_band, month)
HAVING count(*) > 0
