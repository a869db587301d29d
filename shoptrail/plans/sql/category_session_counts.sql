SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM actions
WHERE kind = 'click' AND session_id <> ''
GROUP BY ALL
