WITH seen AS (
    SELECT DISTINCT coalesce(area, 'unknown') AS area, ts::DATE AS day, user_id
    FROM actions LEFT JOIN city_info USING (city_id)
    WHERE ts IS NOT NULL
)
SELECT
    area,
    action_day,
    count(*) FILTER (day = action_day) AS daily_users,
    count(DISTINCT user_id) AS weekly_users,
    daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT area, day AS action_day FROM seen) JOIN seen USING (area)
WHERE action_day - day BETWEEN 0 AND 6
GROUP BY area, action_day
