SELECT
    page_id AS from_page,
    next_page AS to_page,
    count(*) AS transition_count,
    count(DISTINCT session_id) AS session_count,
    visit_count,
    count(*) / visit_count AS share
FROM (SELECT *, count(*) OVER (PARTITION BY page_id) AS visit_count FROM session_rows)
WHERE next_page IS NOT NULL
GROUP BY page_id, next_page, visit_count
