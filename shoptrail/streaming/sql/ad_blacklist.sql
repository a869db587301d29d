SELECT
    user_id,
    ad_id,
    count(*) AS click_count,
    max(count(*)) OVER (PARTITION BY user_id) >= 100 AS banned
FROM admitted_clicks
GROUP BY user_id, ad_id
