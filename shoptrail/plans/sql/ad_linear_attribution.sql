WITH orders AS MATERIALIZED (
    SELECT row_number() OVER () AS order_id, user_id::VARCHAR AS user_id, epoch_ms(ts) AS order_ms
    FROM actions
    WHERE kind = 'order' AND ts IS NOT NULL
),
shares AS (
    SELECT ad_id, 1 / count(*) OVER (PARTITION BY order_id) AS share
    FROM orders JOIN clicks USING (user_id)
    WHERE order_ms - click_ms BETWEEN 0 AND 86400000
)
SELECT ad_id, count(*) AS click_count, coalesce(credit, 0) AS credited_orders
FROM clicks LEFT JOIN (SELECT ad_id, sum(share) AS credit FROM shares GROUP BY ad_id) USING (ad_id)
GROUP BY ad_id, credit
