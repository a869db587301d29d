WITH guest AS (SELECT user_id FROM actions GROUP BY ALL ORDER BY count(*) DESC, user_id LIMIT 1),
accounts AS (
    SELECT session_id, ts, min(user_id) AS account
    FROM session_rows ANTI JOIN guest USING (user_id)
    GROUP BY ALL
),
moved AS (
    SELECT session_id, user_id, account
    FROM (SELECT * FROM session_rows SEMI JOIN guest USING (user_id)) AS guests
    ASOF JOIN (SELECT session_id AS signed_in, ts, account FROM accounts) AS later
        ON session_id = signed_in AND guests.ts <= later.ts
)
SELECT
    user_id,
    logged_rows,
    logged_rows + coalesce(gained, 0) - coalesce(lost, 0) AS resolved_rows,
    coalesce(sessions, 0) AS stitched_sessions
FROM (SELECT user_id, count(*) AS logged_rows FROM actions GROUP BY ALL)
LEFT JOIN (SELECT user_id, count(*) AS lost FROM moved GROUP BY ALL) USING (user_id)
LEFT JOIN (
    SELECT account AS user_id, count(*) AS gained, count(DISTINCT session_id) AS sessions
    FROM moved
    GROUP BY account
) USING (user_id)
