SELECT
    session_id,
    last(user_id ORDER BY ts, user_id) AS user_id,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    date_diff('second', min(ts), max(ts)) AS duration_seconds,
    arg_min(page_id, place) AS entry_page,
    arg_max(page_id, place) AS exit_page,
    count(*) AS step_count,
    count(DISTINCT page_id) AS page_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM session_rows
GROUP BY session_id
