SELECT
    session_id,
    min(ts) AS started_at,
    count(*) AS step_count,
    list(page_id ORDER BY place) AS pages
FROM session_rows
GROUP BY session_id
