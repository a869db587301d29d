WITH delays AS (
    SELECT orders.ts::DATE AS order_day, date_diff('second', orders.ts, payments.ts) AS seconds
    FROM (SELECT * FROM session_rows WHERE kind = 'order') AS orders
    ASOF JOIN (SELECT DISTINCT session_id, ts FROM session_rows WHERE kind = 'pay') AS payments
        ON orders.session_id = payments.session_id AND orders.ts <= payments.ts
)
SELECT
    order_day,
    count(*) AS paid_orders,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
    count(*) FILTER (seconds > 1800) AS slow_orders
FROM delays
GROUP BY order_day
