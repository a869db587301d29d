SELECT
    condition_id, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (
        PARTITION BY condition_id
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank
FROM conditions
JOIN category_events
    ON ts >= coalesce(start_at, '-infinity') AND ts < coalesce(end_before, 'infinity')
WHERE status = 'ok'
GROUP BY condition_id, category_id
QUALIFY rank <= 10
