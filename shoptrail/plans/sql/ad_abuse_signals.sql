SELECT
    user_id,
    count(*) AS click_count,
    max(on_ad) AS top_ad_clicks,
    max(in_minute) AS peak_minute_clicks,
    count(*) FILTER (hop) AS area_hops
FROM (
    SELECT
        user_id,
        count(*) OVER (PARTITION BY user_id, ad_id) AS on_ad,
        count(*) OVER (
            PARTITION BY user_id ORDER BY click_ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING
        ) AS in_minute,
        area <> lag(area) OVER in_order AND click_ms - lag(click_ms) OVER in_order <= 60000 AS hop
    FROM clicks
    WINDOW in_order AS (PARTITION BY user_id ORDER BY click_ms, area)
)
GROUP BY user_id
