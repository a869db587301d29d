WITH credits AS (
    SELECT ad_id, count(*) AS orders, count(DISTINCT orders.user_id) AS buyers
    FROM (
        SELECT user_id::VARCHAR AS user_id, epoch_ms(ts) AS ms
        FROM actions
        WHERE kind = 'order' AND ts IS NOT NULL
    ) AS orders
    ASOF JOIN (SELECT user_id, click_ms, min(ad_id) AS ad_id FROM clicks GROUP BY ALL) AS latest
        ON orders.user_id = latest.user_id AND ms >= click_ms
    WHERE ms - click_ms <= 86400000
    GROUP BY ad_id
)
SELECT
    ad_id,
    count(*) AS click_count,
    coalesce(orders, 0) AS order_count,
    coalesce(buyers, 0) AS buyer_count
FROM clicks LEFT JOIN credits USING (ad_id)
GROUP BY ALL
