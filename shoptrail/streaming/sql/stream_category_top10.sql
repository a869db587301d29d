SELECT
    date_trunc('hour', ts) AS action_hour, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (
        PARTITION BY action_hour
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank
FROM category_events
WHERE ts IS NOT NULL
GROUP BY action_hour, category_id
QUALIFY rank <= 10
