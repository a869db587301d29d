SELECT page_id AS from_page, next_page AS to_page, session_id, count(*) AS transition_count
FROM session_rows
WHERE next_page IS NOT NULL
GROUP BY ALL
