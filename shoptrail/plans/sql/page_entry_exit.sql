SELECT
    page_id,
    count(*) AS visit_count,
    count(*) FILTER (place = 1) AS entry_count,
    count(*) FILTER (next_page IS NULL) AS exit_count,
    count(*) FILTER (place = 1 AND next_page IS NULL) AS bounce_count,
    exit_count / visit_count AS exit_rate,
    bounce_count / nullif(entry_count, 0) AS bounce_rate
FROM session_rows
GROUP BY page_id
