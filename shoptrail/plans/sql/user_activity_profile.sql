WITH favourites AS (
    SELECT user_id, click_category_id AS favourite
    FROM actions
    WHERE ts IS NOT NULL AND kind = 'click'
    GROUP BY user_id, favourite
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, favourite) = 1
)
SELECT
    user_id,
    count(DISTINCT nullif(session_id, '')) AS session_count,
    count(DISTINCT ts::DATE) AS active_days,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    max(ts) AS last_action_at,
    max(favourite) AS favourite_category_id
FROM user_info
LEFT JOIN (SELECT * FROM actions WHERE ts IS NOT NULL) USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id
