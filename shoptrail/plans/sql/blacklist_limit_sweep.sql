WITH numbered AS (
    SELECT
        user_id,
        arrived_ms // 5000 AS slot,
        row_number() OVER (PARTITION BY user_id, ad_id ORDER BY arrived_ms) AS nth
    FROM clicks
),
bans AS (
    SELECT user_id, nth::INT AS click_limit, min(slot) AS last_slot
    FROM numbered
    WHERE nth IN (10, 25, 50, 100, 200, 400)
    GROUP BY ALL
)
SELECT
    click_limit,
    count(DISTINCT user_id) AS banned_users,
    count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM blocked_users)) AS listed_users,
    count(*) FILTER (slot > last_slot) AS dropped_clicks
FROM numbered JOIN bans USING (user_id)
RIGHT JOIN (SELECT unnest([10, 25, 50, 100, 200, 400]) AS click_limit) USING (click_limit)
GROUP BY click_limit
