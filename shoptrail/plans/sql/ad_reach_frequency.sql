SELECT
    ad_id,
    sum(n)::BIGINT AS click_count,
    count(*) AS user_count,
    count(*) FILTER (n >= 2) AS repeat_users,
    max(n) AS max_user_clicks,
    sum(if(abuser, n, 0))::BIGINT AS abuser_clicks,
    abuser_clicks / click_count AS abuser_share
FROM (
    SELECT
        ad_id,
        count(*) AS n,
        max(count(*)) OVER (PARTITION BY user_id) >= 100
            OR user_id IN (SELECT user_id FROM blocked_users) AS abuser
    FROM clicks
    GROUP BY user_id, ad_id
)
GROUP BY ad_id
