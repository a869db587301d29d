SELECT session_id, ts AS ordered_at, count(*) AS order_count
FROM session_rows AS orders
WHERE kind = 'order' AND NOT EXISTS (
    SELECT 1
    FROM session_rows AS payments
    WHERE payments.kind = 'pay' AND payments.session_id = orders.session_id
        AND date_diff('second', orders.ts, payments.ts) BETWEEN 0 AND 1800
)
GROUP BY ALL
