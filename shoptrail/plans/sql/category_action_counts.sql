SELECT category_id, kind AS action_type, count(*) AS action_count
FROM category_events
GROUP BY ALL
