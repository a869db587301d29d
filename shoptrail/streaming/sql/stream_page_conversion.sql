SELECT
    page_id AS from_page,
    next_page AS to_page,
    count(*) AS transition_count,
    visit_count,
    floor(count(*)::DOUBLE / visit_count * 100)::BIGINT AS conversion_pct
FROM session_rows
JOIN (SELECT page_id, count(ts) AS visit_count FROM actions GROUP BY ALL) USING (page_id)
WHERE page_id BETWEEN 1 AND 6 AND next_page = page_id + 1
GROUP BY page_id, next_page, visit_count
