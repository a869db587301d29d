WITH clicked AS (
    SELECT
        *,
        min(ts) FILTER (kind = 'click') OVER (PARTITION BY session_id, category_id) AS clicked_at
    FROM category_events
    WHERE session_id <> '' AND ts IS NOT NULL
),
ordered AS (
    SELECT
        *,
        min(ts) FILTER (kind = 'order' AND ts >= clicked_at)
            OVER (PARTITION BY session_id, category_id) AS ordered_at
    FROM clicked
    WHERE clicked_at IS NOT NULL
)
SELECT
    category_id,
    count(DISTINCT session_id) AS clicked_sessions,
    count(DISTINCT session_id) FILTER (ordered_at IS NOT NULL) AS ordered_sessions,
    count(DISTINCT session_id) FILTER (kind = 'pay' AND ts >= ordered_at) AS paid_sessions
FROM ordered
GROUP BY category_id
