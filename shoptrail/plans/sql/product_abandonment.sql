WITH ordered AS (
    SELECT session_id, ts, unnest(order_products) AS product_id
    FROM session_rows
    WHERE kind = 'order'
),
paid AS (
    SELECT session_id, ts, unnest(pay_products) AS product_id FROM session_rows WHERE kind = 'pay'
)
SELECT
    product_id,
    count(DISTINCT session_id) AS ordered_sessions,
    ordered_sessions
        - count(DISTINCT session_id) FILTER (paid.ts >= ordered.ts) AS abandoned_sessions,
    abandoned_sessions / ordered_sessions AS abandon_rate
FROM ordered LEFT JOIN paid USING (session_id, product_id)
GROUP BY product_id
