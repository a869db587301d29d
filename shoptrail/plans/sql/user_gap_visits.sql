WITH gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) AS gap
    FROM actions
    WHERE ts IS NOT NULL
),
visits AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps
)
SELECT
    user_id,
    visit::INT AS visit_number,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    count(*) AS step_count,
    count(DISTINCT nullif(session_id, '')) AS session_count
FROM visits
GROUP BY user_id, visit
